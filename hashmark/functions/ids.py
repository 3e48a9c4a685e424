"""Column expressions for player ids."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract, replace
from pyspark.sql.types import DataType, FractionalType

# Skips leading zeros, then whitespace, and stops before trailing whitespace, ignoring dashes.
_ID_CORE = r"(?s)^[-0]*+[-\p{IsWhite_Space}]*+(.*[^-\p{IsWhite_Space}]|)"

# Placeholder player id that the league host uses for an empty lineup slot.
EMPTY_SLOT = "0"


def normalize_id(stats_id: Column | str) -> Column:
    """Remove dashes, then leading zeros, then surrounding whitespace from a stats id.

    The order matters: zeros that follow leading whitespace are preserved.
    """
    return replace(regexp_extract(stats_id, _ID_CORE, 1), lit("-"))


def cast_id_to_string(value: Column, data_type: DataType) -> Column:
    """Cast an id of any type to string. For example, the double 4046.0 becomes '4046'."""
    if isinstance(data_type, FractionalType):
        value = value.try_cast("decimal(38, 0)")
    return value.cast("string")


def distinct_player_ids(*array_cols: str) -> Column:
    """Concatenate and deduplicate array columns of host ids, preserving first-occurrence order.

    Null arrays are treated as empty. Null elements and empty-slot placeholders are dropped.
    """
    concat_args = ", ".join(f"coalesce({col}, array())" for col in array_cols)
    return expr(f"array_except(concat({concat_args}), array('{EMPTY_SLOT}', NULL))")
