"""User-supplied ADP files: CSV, record-oriented JSON, column-oriented JSON or NDJSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from hashmark.functions import json_text
from hashmark.functions.sql import bind_once
from hashmark.operators.shaping import evaluate_once
from hashmark.session import configure_session
from hashmark.sources.adp_feeds import (
    csv_entries_sql,
    entry,
    json_entries_sql,
    market_entries,
)

EXTENSIONS = ("csv", "json", "ndjson")
FIELDS = ("full_name", "position", "adp")
BYTE_ORDER_MARK = chr(0xFEFF)

# An entry may also have a free-text note.
_ALL_FIELDS = (*FIELDS, "note")
_ALIASES = [(name,) for name in _ALL_FIELDS]


def read_adp_files(spark: SparkSession, path: str, season: int) -> DataFrame:
    """Read the file or directory at ``path`` into the layout of the landing table."""
    raw_df = configure_session(spark).read.text(path, wholetext=True)
    contents_df = raw_df.selectExpr(
        "_metadata.file_path AS location", "value AS content"
    )
    # The scan skips zero-byte files. Join from the file listing so they can be reported as empty.
    listing_df = spark.createDataFrame(
        [(uri,) for uri in raw_df.inputFiles()], "location string"
    )
    # Normalize the join key: the listing and the scan use different URI prefixes and escaping.
    normalized_path = expr(
        r"url_decode(replace(regexp_replace(location, '^[^/]*/+', ''), '+', '%2B'))"
    )
    return (
        listing_df.select(normalized_path.alias("file"))
        .join(
            contents_df.select(normalized_path.alias("file"), "content"), "file", "left"
        )
        .selectExpr(
            "xxhash64(file) AS file_id",
            f"{int(season)} AS season",
            "substring_index(file, '/', -1) AS file_name",
            "content",
        )
    )


def _record_entries_sql(records_sql: str) -> str:
    """Build SQL to parse a variant array into entries; null unless every element is an object."""
    all_objects = f"forall(records, item -> {json_text.is_object('item')})"
    entries_sql = json_entries_sql("records", _ALIASES)
    return bind_once(
        "records", records_sql, f"CASE WHEN {all_objects} THEN {entries_sql} END"
    )


def _column_oriented_entries_sql(document: str) -> str:
    """Build SQL to parse ``{field: {row label: value}}`` JSON into entries, in document order."""
    schema = ", ".join(f"{name} map<string, variant>" for name in _ALL_FIELDS)
    rows_sql = "transform_values(cols.full_name, (label, value) -> array(value))"
    for index, column in enumerate(
        ["cols.position", "cols.adp", "coalesce(cols.note, map())"], 1
    ):
        previous_values = ", ".join(f"known[{i}]" for i in range(index))
        rows_sql = f"map_zip_with({rows_sql}, {column}, (label, known, value) -> array({previous_values}, value))"
    parsers = (json_text.text, json_text.text, json_text.numeral, json_text.text)
    entry_sql = entry(*(parse(f"r[{index}]") for index, parse in enumerate(parsers)))
    entries_sql = f"transform(filter(map_values({rows_sql}), r -> r[0] IS NOT NULL), r -> {entry_sql})"
    return bind_once("cols", json_text.read(document, schema), entries_sql)


def validate_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's entries into ``content``, or set a rejection ``reason`` if invalid."""
    text_df = files_df.selectExpr(
        "file_id",
        "smallint(season) AS season",
        "file_name",
        r"lower(regexp_extract(file_name, r'\.([^.]*)\z')) AS extension",
        f"if(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content) AS text",
    )
    json_strings_sql = r"""CASE extension WHEN 'json' THEN array(text)
        WHEN 'ndjson' THEN filter(split(text, '\n'), line -> line RLIKE r'\S') END"""
    docs_sql = f"transform({json_strings_sql}, piece -> {json_text.parse('piece')})"
    content_sql = f"""CASE
        WHEN coalesce(text, '') = '' THEN NULL
        WHEN extension = 'csv' THEN {csv_entries_sql("text", _ALL_FIELDS)}
        WHEN extension = 'ndjson' THEN {_record_entries_sql("docs")}
        WHEN {json_text.is_object("get(docs, 0)")} THEN {_column_oriented_entries_sql("text")}
        ELSE {_record_entries_sql(json_text.array_elements("get(docs, 0)"))}
        END"""
    reason_sql = f"""CASE
        WHEN extension NOT IN {EXTENSIONS} THEN 'unsupported_extension'
        WHEN coalesce(text, '') = '' THEN 'empty'
        WHEN exists(docs, doc -> doc IS NULL) THEN 'bad_json'
        WHEN content IS NULL THEN 'bad_shape'
        END"""
    parsed_df = evaluate_once(
        evaluate_once(text_df, "docs", docs_sql), "content", content_sql
    )
    return parsed_df.selectExpr(
        "file_id",
        "season",
        "file_name",
        "extension",
        "content",
        f"{reason_sql} AS reason",
    )


def explode_file_entries(validated_df: DataFrame) -> DataFrame:
    """Explode valid files into one row per entry."""
    return market_entries(validated_df.select("file_id", "season", "content"))


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return unsupported and unparseable files with their rejection reasons."""
    return validated_df.filter("content IS NULL").select(
        "file_id", "season", "file_name", "reason"
    )
