"""Schema drift handling: discover a feed's undeclared fields and preserve them as columns.

A field's *path* is the dot-separated sequence of keys leading to it through nested objects.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    from_json,
    inline,
    lit,
    size,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructField

from hashmark.functions import json_text
from hashmark.functions.sql import map_from_entries_keep_last, bind_once, literal, quote
from hashmark.scratch import collect_small, materialize

# Column metadata key that stores an undeclared field's source path.
PATH_KEY = "path"

# Infers the narrowest column type that can hold a field's raw value.
_COLUMN_TYPE_SQL = r"""CASE field.json_type
    WHEN 'number' THEN if(
        field.text RLIKE r'^-?[0-9]+\z' AND try_cast(field.text AS bigint) IS NOT NULL,
        'bigint', 'double')
    ELSE field.json_type END"""


def profile_fields(entries_df: DataFrame) -> DataFrame:
    """Return entry count, payload count and first ``seq`` per feed, path and JSON type.

    ``entry`` is a JSON object string. Duplicate paths within an entry are counted once.
    """
    path_types_sql = f"transform({json_text.extract_leaves('entry')}, field -> (field.path, field.json_type))"
    fields_df = entries_df.selectExpr(
        "feed", "seq", f"inline(array_distinct({path_types_sql})) AS (path, json_type)"
    )
    return fields_df.groupBy("feed", "path", "json_type").agg(
        expr("count(*) AS entries"),
        expr("count(DISTINCT seq) AS payloads"),
        expr("min(seq) AS first_seq"),
    )


def expand_undeclared_fields(
    df: DataFrame,
    declared_paths: Collection[str],
    existing_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Replace the JSON string ``entry`` with a typed column for each non-null undeclared path.

    A column is inferred as boolean, bigint, double or array of strings if all its values match,
    and as string otherwise. For duplicate paths in an entry, the last value is used. Paths keep
    their column names from ``existing_fields``, so new columns never collide with earlier loads.
    """
    extracted_df = materialize(
        df.selectExpr(
            "* EXCEPT (entry)", f"{_undeclared_values_sql(declared_paths)} AS entry"
        )
    )
    types_df = (
        extracted_df.selectExpr("explode(entry)")
        .groupBy("key")
        .agg(collect_set("value.kind"))
    )
    names_by_path = {
        field.metadata.get(PATH_KEY): field.name for field in existing_fields
    }
    used_names = {
        name.lower()
        for name in (*extracted_df.drop("entry").columns, *names_by_path.values())
    }
    columns = []
    for path, observed_types in sorted(collect_small(types_df, "undeclared fields")):
        name = names_by_path.get(path) or next(
            name
            for name in _candidate_column_names(path)
            if name.lower() not in used_names
        )
        used_names.add(name.lower())
        # Paths are untrusted feed input, so never interpolate them into SQL.
        raw_value = try_element_at("entry", lit(path))["text"]
        columns.append(
            _cast_to_inferred_type(raw_value, set(observed_types)).alias(
                name, metadata={PATH_KEY: path}
            )
        )
    return extracted_df.select(*extracted_df.drop("entry").columns, *columns)


def describe_undeclared_fields(
    stored_df: DataFrame, fields: Sequence[StructField], group_col: str
) -> DataFrame:
    """Return each populated undeclared column's type, non-null count and total per ``group_col``.

    ``total`` is the sum of numbers or the count of true values or array elements; null for strings.
    """
    field_structs = []
    for field in fields:
        value = col(quote(field.name))
        type_name = field.dataType.simpleString().partition("<")[0]
        amount = (
            {"string": lit(None), "array": size(value)}
            .get(type_name, value)
            .cast("double")
        )
        path = lit(field.metadata[PATH_KEY])
        field_structs.append(struct(path, lit(type_name), value.isNotNull(), amount))
    schema = (
        "array<struct<path string, stored_type string, filled boolean, amount double>>"
    )
    values_df = stored_df.select(
        group_col, inline(array(*field_structs).cast(schema))
    ).filter("filled")
    return values_df.groupBy(group_col, "path", "stored_type").agg(
        expr("count(*) AS filled"), expr("sum(amount) AS total")
    )


def _undeclared_values_sql(declared_paths: Collection[str]) -> str:
    """Build SQL mapping each undeclared path in ``entry`` to its raw value and column type."""
    declared_sql = f"array({', '.join(map(literal, sorted(declared_paths)))})"
    fields_sql = f"""filter({json_text.extract_leaves("entry")},
        field -> field.json_type != 'null' AND NOT array_contains({declared_sql}, field.path))"""
    map_entries_sql = f"""transform({fields_sql}, field -> named_struct(
        'key', field.path, 'value', named_struct('text', field.text, 'kind', {_COLUMN_TYPE_SQL})))"""
    # Fast path: most entries are flat and contain only declared fields, which is cheap to check.
    keys_sql = f"map_keys({json_text.read('entry', 'map<string, string>')})"
    is_flat_and_declared = f"instr(substr(entry, 2), '{{') = 0 AND size(array_except({keys_sql}, {declared_sql})) = 0"
    return f"CASE WHEN NOT ({is_flat_and_declared}) THEN {bind_once('found', map_entries_sql, map_from_entries_keep_last('found'))} END"


def _candidate_column_names(path: str) -> Iterator[str]:
    """Yield column names in priority order. Spark and the store reserve leading underscores."""
    name = path.replace(".", "_")
    if name and not name.startswith("_"):
        yield name
    yield f"feed_{name}"
    yield from (f"feed_{name}_{suffix}" for suffix in count(2))


def _cast_to_inferred_type(raw_value: Column, observed_types: set[str]) -> Column:
    if observed_types == {"array"}:
        return from_json(raw_value, "array<string>", json_text.PARSER_OPTIONS)
    if observed_types == {"bigint", "double"}:
        return raw_value.try_cast("double")
    return (
        raw_value.try_cast(observed_types.pop())
        if len(observed_types) == 1
        else raw_value
    )
