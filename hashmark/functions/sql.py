"""Helpers for building SQL expression strings."""

import re

DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a Python value as a SQL literal. Floats become doubles, not decimals."""
    if isinstance(value, str):
        # Escape braces to prevent Spark's ${...} variable substitution, which runs before parsing.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return f"double('{value}')" if isinstance(value, float) else str(int(value))


def finite(number: str) -> str:
    """Replace NaN and infinite doubles with null. Both yield NaN when taken modulo infinity."""
    return f"nanvl({number} % double('inf'), NULL)"


def decimal_number(text: str) -> str:
    """Parse decimal text as a double, or return null. A plain cast also accepts '1f' and 'NaN'."""
    number = finite(f"try_cast({text} AS double)")
    return f"CASE WHEN {text} RLIKE r'{DECIMAL_PATTERN}' THEN {number} END"


def whole_number(text: str) -> str:
    """Parse text as an int, returning null if it is not an integer or is out of range."""
    return rf"try_cast(nullif(regexp_extract({text}, r'^([+-]?[0-9]+)(\.0*)?\z'), '') AS int)"


def bind_once(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body`` so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def map_from_entries_keep_last(entries: str) -> str:
    """Build a map from an array of ``(key, value)`` structs, keeping the last value per key."""
    later_keys = "slice(pairs.key, i + 2, size(pairs))"
    last_per_key = (
        f"filter(pairs, (pair, i) -> NOT array_contains({later_keys}, pair.key))"
    )
    deduped = (
        f"if(size(array_distinct(pairs.key)) = size(pairs), pairs, {last_per_key})"
    )
    return bind_once("pairs", entries, f"map_from_entries({deduped})")
