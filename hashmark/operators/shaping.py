"""Schema transformations and filters shared across jobs."""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, to_json
from pyspark.sql.types import (
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from hashmark.errors import SchemaError
from hashmark.functions.ids import cast_id_to_string
from hashmark.functions.sql import literal, quote

# Columns that have the same type in every stored table.
CANONICAL_TYPES = {
    "player_id": "string",
    "league_id": "string",
    "team_id": "string",
    "season": "smallint",
    "week": "tinyint",
    "position": "string",
}


def conform_types(
    df: DataFrame, types: Mapping[str, str] = CANONICAL_TYPES
) -> DataFrame:
    """Cast the columns listed in ``types``, where present, and leave all others unchanged."""
    casts = {}
    for field in df.schema:
        target_type = types.get(field.name)
        if target_type not in (None, field.dataType.simpleString()):
            column = col(quote(field.name))
            if target_type == "string":
                column = cast_id_to_string(column, field.dataType)
            casts[field.name] = column.cast(target_type)
    return df.withColumns(casts) if casts else df


def merge_schema_fields(
    existing: Sequence[StructField], incoming: Iterable[StructField]
) -> list[StructField]:
    """Append new fields to the existing ones, widening conflicting types to double or string."""
    fields = {field.name: field for field in existing}
    for field in incoming:
        existing_field = fields.get(field.name, field)
        dtype = existing_field.dataType
        if dtype.simpleString() != field.dataType.simpleString():
            both_numeric = isinstance(dtype, NumericType) and isinstance(
                field.dataType, NumericType
            )
            dtype = DoubleType() if both_numeric else StringType()
        fields[field.name] = StructField(
            field.name, dtype, True, existing_field.metadata
        )
    return list(fields.values())


def widen_columns(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Cast columns to the types from ``merge_schema_fields``. Complex types widen to JSON strings."""
    target_types = {field.name: field.dataType.simpleString() for field in fields}
    columns = []
    for name, dtype in df.dtypes:
        column = col(quote(name))
        if target_types.get(name, dtype) != dtype:
            column = (
                to_json(column) if "<" in dtype else column.cast(target_types[name])
            ).alias(name)
        columns.append(column)
    return df.select(*columns)


def find_first_column(df: DataFrame, names: Sequence[str]) -> str | None:
    """Return the first of ``names`` that is a column of ``df`` (case-sensitive), or None."""
    return next((name for name in names if name in df.columns), None)


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise ``SchemaError`` listing any of ``names`` that are missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(
            f"Missing {', '.join(missing)} in {description}; found {df.columns}"
        )


def filter_by_values(df: DataFrame, **allowed_values: Collection | None) -> DataFrame:
    """Keep rows whose columns hold a listed value. None allows all values, an empty list none."""
    for name, values in allowed_values.items():
        if values is not None:
            values_sql = ", ".join(map(literal, values))
            df = df.filter(
                f"{quote(name)} IN ({values_sql})" if values_sql else "false"
            )
    return df


def add_literals_and_select(
    df: DataFrame, constants: Mapping[str, object], output_cols: Sequence[str]
) -> DataFrame:
    """Add constant columns, then select ``output_cols`` in order, skipping any that are missing."""
    with_literals = df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return with_literals.select(
        *[quote(name) for name in output_cols if name in with_literals.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into columns named by path, as in ``a_b_c``. Arrays are unchanged."""

    def iter_leaf_columns(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterable[Column]:
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, path)
            else:
                yield col(".".join(map(quote, path))).alias("_".join(path))

    return df.select(*iter_leaf_columns(df.schema, ()))


def cross_join_settings(
    df: DataFrame, settings: Sequence[Mapping], schema: str
) -> DataFrame:
    """Cross join ``df`` with a short list of settings, adding their fields as columns."""
    settings_array = from_json(
        lit(json.dumps(list(settings))), f"array<struct<{schema}>>"
    )
    return df.select("*", inline(settings_array))


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from SQL literals, so reading it needs no Python worker."""
    structs = ", ".join(f"struct({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column, such as a parsed document, that later steps must not recompute.

    The optimizer inlines a projected expression into every filter that uses it, so the expression
    is wrapped in a generator, which acts as an optimization barrier.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
