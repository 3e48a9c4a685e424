"""Season rosters: each season's players, with both their stats ID and their league host ID."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.errors import SchemaError
from hashmark.functions.names import concat_full_name
from hashmark.operators.shaping import conform_types, find_first_column, require_columns
from hashmark.sources.layouts import read_mixed_layouts

# Historical aliases for the ID and name columns, in priority order.
ID_COLUMNS = ("player_id", "gsis_id", "gsis_it_id", "gameday_id")
NAME_COLUMNS = ("display_name", "player_name")
NAME_PARTS = ("first_name", "last_name")

# Types of all columns read, across all file layouts.
COLUMN_TYPES = {
    "seq": "bigint",
    "season": "int",
    **dict.fromkeys(
        [*ID_COLUMNS, *NAME_COLUMNS, *NAME_PARTS, "sleeper_id", "position"], "string"
    ),
}


def read_rosters(spark: SparkSession, path: str) -> DataFrame:
    """Read raw roster files with mixed layouts, normalizing each with ``canonical_listings``."""
    return read_mixed_layouts(spark, path, COLUMN_TYPES, canonical_listings)


def canonical_listings(raw: DataFrame) -> DataFrame:
    """Map raw rows, uncleaned, to ``season, gsis_id, sleeper_id, full_name, position, seq``.

    The ID and the name each come from one source column, chosen from the input schema. Nulls in
    that column are never coalesced with another.
    """
    id_col = find_first_column(raw, ID_COLUMNS)
    if id_col is None:
        raise SchemaError(f"Rosters have no id column; expected one of {ID_COLUMNS}")
    require_columns(raw, ["seq", "season", "sleeper_id", "position"], "rosters")
    typed_df = conform_types(
        raw, {id_col: "string", "sleeper_id": "string", "season": "smallint"}
    )
    gsis_id = col(id_col).alias("gsis_id")
    full_name = _build_full_name(raw).alias("full_name")
    return typed_df.select(
        "season", gsis_id, "sleeper_id", full_name, "position", "seq"
    )


def _build_full_name(raw: DataFrame) -> Column:
    name_col = find_first_column(raw, NAME_COLUMNS)
    if name_col is not None:
        return col(name_col)
    require_columns(raw, NAME_PARTS, f"rosters that have none of {NAME_COLUMNS}")
    return concat_full_name(*NAME_PARTS)
