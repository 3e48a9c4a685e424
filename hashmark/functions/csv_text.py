"""SQL expressions for parsing a column of CSV documents, each with its own header."""

from collections.abc import Sequence

from hashmark.functions.sql import bind_once, literal

# Matches a field and its trailing comma. The field is double-quoted (with "" escapes) or unquoted.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'

# Matches a record up to the first unquoted line break. A field counts as quoted only if its closing
# quote ends the field, so an unbalanced quote cannot consume the following records.
_QUOTED_OR_BARE = r'(?>"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)'
RECORD_PATTERN = rf"({_QUOTED_OR_BARE}(?:,{_QUOTED_OR_BARE})*+)(?:\r?\n|\z)"


def lines(document: str) -> str:
    """Split a document into non-empty records on LF or CRLF outside quoted fields."""
    return f"array_remove(regexp_extract_all({document}, r'{RECORD_PATTERN}'), '')"


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes."""
    return f"regexp_extract_all(concat({line}, ','), r'{FIELD_PATTERN}')"


def unquote(field: str) -> str:
    """Unquote and unescape a raw field. Empty fields become null."""
    unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL
        WHEN {field} LIKE '"%"' THEN {unescaped} ELSE {field} END"""


def places(header: str, required: Sequence[str], optional: Sequence[str] = ()) -> str:
    """Return each column's zero-based header index, or null if a required column is missing."""
    header_cols = f"transform({split_raw_fields(header)}, title -> {unquote('title')})"
    requested = f"array({', '.join(map(literal, [*required, *optional]))})"
    indices = bind_once(
        "titles",
        header_cols,
        f"transform({requested}, w -> int(array_position(titles, w)) - 1)",
    )
    has_required = f"array_min(slice(found, 1, {len(required)})) >= 0"
    return bind_once("found", indices, f"CASE WHEN {has_required} THEN found END")


def records(
    document: str, required: Sequence[str], optional: Sequence[str] = ()
) -> str:
    """Return each record's requested fields, or null if the header lacks a required column."""
    rows = (
        f"transform(slice(lines, 2, size(lines)), line -> {split_raw_fields('line')})"
    )
    selected = f"transform(places, place -> {unquote('get(fields, place)')})"
    body = (
        f"CASE WHEN places IS NOT NULL THEN transform({rows}, fields -> {selected}) END"
    )
    indices = places("get(lines, 0)", required, optional)
    return bind_once("lines", lines(document), bind_once("places", indices, body))
