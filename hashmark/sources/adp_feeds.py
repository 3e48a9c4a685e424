"""Parsers for the three draft-market feeds of average draft position (ADP) by player name.

``csv``      a table whose columns include Player, Pos and ADP
``keyed``    JSON with records in a ``players`` object, falling back to an ``overall`` array
``grouped``  JSON with records in one or more arrays, with varying field names
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions import csv_text, json_text
from hashmark.functions.sql import decimal_number, bind_once
from hashmark.sources.payloads import (
    IS_INVALID_JSON,
    IS_EMPTY,
    Feed,
    explode_numbered_entries,
)

SOURCES = ("csv", "keyed", "grouped")
DEFAULT_SOURCE = "grouped"

# The only source whose ADP values depend on the requested league size.
SIZED_SOURCE = "grouped"

# Each source's field names for player name, position and ADP; aliases are in priority order.
CSV_FIELDS = ("Player", "Pos", "ADP")
KEYED_FIELDS = (("name",), ("position",), ("adp",))
GROUPED_FIELDS = (
    ("full_name", "name", "player_name"),
    ("position", "pos"),
    ("adp", "overall", "average_pick"),
)


def entry(full_name: str, position: str, adp: str, note: str | None = None) -> str:
    """Build SQL for an ADP entry struct. ADP stays a string because feeds may send 'N/A'."""
    note_sql = f", 'note', {note}" if note else ""
    return f"named_struct('full_name', {full_name}, 'position', {position}, 'adp', {adp}{note_sql})"


def csv_entries_sql(document: str, fields: Sequence[str]) -> str:
    """Build SQL to parse CSV entries; null if the header lacks any of the first three fields."""
    entry_sql = entry(*(f"record[{index}]" for index in range(len(fields))))
    return f"transform({csv_text.records(document, fields[:3], fields[3:])}, record -> {entry_sql})"


def json_entries_sql(records: str, fields: Sequence[Sequence[str]]) -> str:
    """Build SQL to parse a variant array into entries, using each field's first non-null alias."""
    parsers = (json_text.text, json_text.text, json_text.numeral, json_text.text)
    field_exprs = [
        f"coalesce({', '.join(parse(json_text.get_field('record', alias)) for alias in aliases)})"
        for parse, aliases in zip(parsers, fields)
    ]
    return f"transform({records}, record -> {entry(*field_exprs)})"


def _null_if_field_missing_sql(entries_sql: str) -> str:
    """Build SQL that nulls the array if a field is missing from every entry (renamed upstream)."""
    required_fields = ("full_name", "position", "adp")
    has_all_fields = " AND ".join(
        f"exists(entries, e -> e.{name} IS NOT NULL)" for name in required_fields
    )
    return bind_once(
        "entries", entries_sql, f"CASE WHEN {has_all_fields} THEN entries END"
    )


# Parse as a map to preserve document order; a variant sorts object fields by key.
_KEYED_RECORDS_SQL = bind_once(
    "lists",
    json_text.read("payload", "players map<string, variant>, overall array<variant>"),
    "coalesce(map_values(lists.players), lists.overall)",
)
_GROUPS_SQL = f"map_values({json_text.read('payload', 'map<string, variant>')})"
_GROUPED_RECORDS_SQL = bind_once(
    "doc",
    json_text.parse("payload"),
    f"""filter(
        CASE WHEN {json_text.is_object("doc")}
            THEN flatten(array_compact(transform({_GROUPS_SQL}, part -> {json_text.array_elements("part")})))
            ELSE {json_text.array_elements("doc")} END,
        item -> {json_text.is_object("item")}
    )""",
)
_HAS_CSV_CONTENT_TYPE = "contains(coalesce(content_type, ''), 'text/csv')"

ADP_FEED = Feed(
    table="adp_payloads",
    request=("season", "source", "teams", "page"),
    content=f"""CASE
        WHEN source = 'csv' AND {_HAS_CSV_CONTENT_TYPE} THEN {csv_entries_sql("payload", CSV_FIELDS)}
        WHEN source = 'keyed' AND {json_text.has_object_at("payload")}
            THEN {_null_if_field_missing_sql(json_entries_sql(_KEYED_RECORDS_SQL, KEYED_FIELDS))}
        WHEN source = 'grouped' THEN {_null_if_field_missing_sql(json_entries_sql(_GROUPED_RECORDS_SQL, GROUPED_FIELDS))}
        END""",
    reasons=(
        ("unknown_source", f"source NOT IN {SOURCES}"),
        ("empty", IS_EMPTY),
        ("not_csv", f"source = 'csv' AND NOT {_HAS_CSV_CONTENT_TYPE}"),
        ("bad_json", f"source != 'csv' AND {IS_INVALID_JSON}"),
    ),
)


def filter_by_market(df: DataFrame, source: str | None, teams: int | None) -> DataFrame:
    """Filter payloads or ADP quotes by source and league size. Pass None to skip a filter."""
    if source is not None:
        if source not in SOURCES:
            raise ValueError(f"Unknown ADP source {source!r}; use one of {SOURCES}")
        df = df.filter(f"source = '{source}'")
    return (
        df
        if teams is None
        else df.filter(f"source != '{SIZED_SOURCE}' OR teams = {teams:d}")
    )


def market_entries(accepted_df: DataFrame) -> DataFrame:
    """Explode accepted payloads or files into one row per entry, with ADP as a number or null."""
    keep_cols = [name for name in accepted_df.columns if name != "content"]
    entries_df = explode_numbered_entries(accepted_df, keep_cols).select(
        *keep_cols, "entry_no", "entry.*"
    )
    return entries_df.withColumn("adp", expr(decimal_number("adp")))
