"""Weekly stats feed: one box score per player and week, re-sent in full on every change."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from hashmark.errors import SchemaError
from hashmark.functions.ids import cast_id_to_string, normalize_id
from hashmark.functions.sql import finite, quote
from hashmark.operators.picking import latest_per_key
from hashmark.operators.shaping import (
    find_first_column,
    require_columns,
    filter_by_values,
)
from hashmark.rules import resolve_weeks
from hashmark.sources.layouts import group_by_layout, read_mixed_layouts

# Names of the ID column across schema versions, in order of preference.
ID_COLUMNS = ("gsis_id", "gsis_it_id", "player_id")

# Maps each scored stat to its column name in the feed.
FEED_STAT_COLUMNS = {
    "pass_yds": "passing_yards",
    "pass_tds": "passing_tds",
    "pass_ints": "interceptions",
    "rush_yds": "rushing_yards",
    "rush_tds": "rushing_tds",
    "rec_rec": "receptions",
    "rec_yds": "receiving_yards",
    "rec_tds": "receiving_tds",
    "fumbles_lost": "fumbles_lost",
}

# Schema of the live feed.
FEED_SCHEMA = (
    "seq bigint, landed_at timestamp_ntz, player_id string, season int, week int, "
    "passing_yards double, passing_tds int, interceptions double, rushing_yards double, "
    "rushing_tds int, receptions int, receiving_yards double, receiving_tds int, "
    "fumbles_lost double"
)

# Types of all columns read, across all schema versions.
COLUMN_TYPES = {
    "seq": "bigint",
    "landed_at": "timestamp_ntz",
    "season": "int",
    "week": "int",
    **dict.fromkeys([*ID_COLUMNS, "recent_team", "opponent_team"], "string"),
    **dict.fromkeys([*FEED_STAT_COLUMNS, *FEED_STAT_COLUMNS.values()], "double"),
}

# Key shared by all versions of a stat line.
LINE_KEY = ("season", "week", "line_id")


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read mixed-schema weekly stat files, returning the raw ``gsis_id`` and the nine stats.

    The ID and stat columns are resolved from each file's own schema.
    """
    return read_mixed_layouts(spark, path, COLUMN_TYPES, _normalize_stat_columns)


def validate_feed_schema(spark: SparkSession, path: str) -> None:
    """Raise ``SchemaError`` if ``FEED_SCHEMA`` would read a file's IDs or stats as null."""
    alternate_names = FEED_STAT_COLUMNS.keys() - FEED_STAT_COLUMNS.values()
    for layout, files in group_by_layout(spark, path).items():
        names = {name for name, _ in layout.columns}
        if names & {*ID_COLUMNS, *alternate_names} != {"player_id"}:
            raise SchemaError(
                f"{files[0]} is not in the live feed's layout; backfill reads it"
            )


def _normalize_stat_columns(raw: DataFrame) -> DataFrame:
    """Rename the ID and stat columns to canonical names. Missing stat columns default to 0."""
    id_column = resolve_id_column(raw)
    require_columns(raw, ["seq", "season", "week"], "weekly stats")
    known_names = {*ID_COLUMNS, *FEED_STAT_COLUMNS, *FEED_STAT_COLUMNS.values()}
    stat_exprs = [
        f"{find_first_column(raw, (stat, feed_name)) or '0D'} AS {stat}"
        for stat, feed_name in FEED_STAT_COLUMNS.items()
    ]
    other_columns = [quote(name) for name in raw.columns if name not in known_names]
    return raw.selectExpr(*other_columns, f"{id_column} AS gsis_id", *stat_exprs)


def resolve_id_column(raw: DataFrame) -> str:
    """Return the name of the stats ID column. Its nulls are never filled from other columns."""
    name = find_first_column(raw, ID_COLUMNS)
    if name is None:
        raise SchemaError(
            f"Weekly stats have no id column; expected one of {ID_COLUMNS}"
        )
    return name


def canonical_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all raw rows with a normalized ``gsis_id`` and canonical names for the nine stats.

    Missing stat columns default to 0. In existing columns, NaN and infinite values become null.
    """
    renamed_df = _normalize_stat_columns(raw)
    require_columns(renamed_df, keep, "weekly stats")
    stat_exprs = [
        f"{finite(f'double({stat})')} AS {stat}" for stat in FEED_STAT_COLUMNS
    ]
    gsis_id = normalize_id(
        cast_id_to_string(col("gsis_id"), renamed_df.schema["gsis_id"].dataType)
    )
    return renamed_df.withColumn("gsis_id", gsis_id).selectExpr(
        "seq",
        "gsis_id",
        "smallint(season) AS season",
        "tinyint(week) AS week",
        *stat_exprs,
        *keep,
    )


def get_line_versions(
    raw: DataFrame, weeks: Collection[int] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return all canonical stat line versions for ``weeks`` (default: the regular season)."""
    return canonical_lines(filter_by_values(raw, week=resolve_weeks(weeks)), keep)


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the version of each stat line with the highest ``seq``, adding a ``line_id`` key.

    ``line_id`` is the normalized ID. A line without an ID cannot be corrected, so it gets a
    surrogate key: its ``seq`` prefixed with a dash, which no normalized ID contains. This also
    prevents null-key skew in downstream joins.
    """
    # concat_ws is non-nullable, so downstream joins don't re-normalize every ID for a null check.
    line_id = "coalesce(gsis_id, concat_ws('-', '', seq)) AS line_id"
    keyed_df = versions_df.selectExpr("* EXCEPT (gsis_id)", line_id)
    gsis_id = "if(startswith(line_id, '-'), NULL, line_id) AS gsis_id"
    return latest_per_key(keyed_df, LINE_KEY).selectExpr("*", gsis_id)


def season_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sum the current stat lines per ID and season, with the row count as ``games``."""
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in columns]
    return lines_df.groupBy("line_id", "season").agg(
        expr("count(*) AS games"), *sum_exprs
    )


def get_latest_lines(raw: DataFrame, weeks: Collection[int] | None = None) -> DataFrame:
    """Return the latest version of each stat line for ``weeks`` (default: the regular season)."""
    return get_latest_versions(get_line_versions(raw, weeks))
