"""Table storage: partitioned Snappy Parquet under one root, readable by any Parquet tool.

All write operations are idempotent, except a plain append. A table must have only one writer at
a time.

Merge cost scales with the batch size. A merge scans only the batch's partitions and key ranges,
rewrites only the files containing replaced rows, and writes each row once.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, pmod, struct
from pyspark.sql.types import StructField, StructType

from hashmark.files import FileSystem
from hashmark.functions.sql import literal
from hashmark.operators.joins import order_keys_by_cardinality, join_null_safe
from hashmark.operators.shaping import (
    CANONICAL_TYPES,
    conform_types,
    require_columns,
    filter_by_values,
    create_literal_table,
    union_all,
    widen_columns,
    merge_schema_fields,
)
from hashmark.scratch import collect_small, materialize, new_scratch_path
from hashmark.sources.swaps import FileSwapManager

# The values of a table's partition columns, in their declared order.
Partition = tuple

# Maximum rows per file, which limits how many rows are rewritten when one changes.
ROWS_PER_FILE = 1_000_000
# Maximum number of key ranges pushed down to the scan for a batch.
NUM_KEY_RANGES = 32
# Limit on collected file paths. Spark could not list a table with more files anyway.
MAX_FILES = 10_000_000

# Column holding each row's file path, relative to the table directory.
_FILE_COLUMN = "_stored_in"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    An ``extensible`` table evolves its schema to include extra input columns. Within a partition,
    files are range-clustered on ``cluster_by``, so a merge on that column can skip most of them.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    extensible: bool = False
    cluster_by: str | None = None

    def renamed(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of declared column names to types, in schema order."""
        return {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }


class Store:
    """Reads and writes the tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether anything has been committed to the table."""
        names = self.files.children(self.path(table))
        return any(not name.startswith(("_", ".")) for name in names)

    def extra_columns(self, table: Table) -> list[StructField]:
        """Return the columns added to an extensible table through schema evolution."""
        schema_json = (
            self.files.read_text(self._columns_file(table))
            if table.extensible
            else None
        )
        return (
            StructType.fromJson(json.loads(schema_json)).fields if schema_json else []
        )

    def read(self, table: Table, **filters: Collection | None) -> DataFrame:
        """Read the declared columns of rows matching ``filters``: ``read(VOR, season=[2024])``.

        Only the required partitions are scanned. A table that was never written reads as empty.
        """
        return self.read_in_full(replace(table, extensible=False), **filters)

    def read_in_full(self, table: Table, **filters: Collection | None) -> DataFrame:
        """Like ``read``, but with an extensible table's extra columns after the declared ones."""
        return filter_by_values(self._scan(table), **filters).drop(_FILE_COLUMN)

    def read_partitions(
        self, table: Table, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read all columns of the given partitions."""
        return self.read_in_full(table).filter(
            _build_partition_filter(table.partition_by, partitions)
        )

    def read_matching(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the rows matching ``keys``, using a null-safe semi join on all its columns."""
        return self._matching(table, keys).drop(_FILE_COLUMN)

    def read_near(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read candidate rows for a join with ``keys``, pruned by partition and key range."""
        stored_df, _ = self._near(table, keys)
        return stored_df.drop(_FILE_COLUMN)

    def seasons(
        self, table: Table, candidates: Collection[int] | None = None
    ) -> list[int]:
        """Return the seasons that have rows in the table, in ascending order."""
        seasons_df = self.read(table, season=candidates).select("season").distinct()
        return sorted(row.season for row in collect_small(seasons_df, "seasons"))

    def partitions_of(self, table: Table, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, sorted."""
        require_columns(df, table.partition_by, f"rows for table {table.name}")
        partitions_df = df.select(*table.partition_by).distinct()
        return sorted(
            map(tuple, collect_small(partitions_df, f"partitions of {table.name}"))
        )

    def existing(
        self, table: Table, partitions: Collection[Partition]
    ) -> list[Partition]:
        """Return the subset of ``partitions`` that exist in storage."""
        return sorted(
            p for p in partitions if self.files.exists(self._folder(table, p))
        )

    def recover(self, table: Table) -> None:
        """Complete an interrupted merge. Every write does this first."""
        self._swaps(table).finish()

    def write(self, table: Table, df: DataFrame, *, append: bool = False) -> str:
        """Overwrite or append to the partitions present in ``df``, and return the table path."""
        self._save(table, self._admit(table, df), "append" if append else "overwrite")
        return self.path(table)

    def rewrite(
        self, table: Table, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``, truncating those that receive no rows."""
        if not partitions:
            return
        existing = self.existing(table, partitions)
        df = materialize(df) if existing else df
        self.write(table, df)
        if table.partition_by and existing:
            for partition in set(existing) - set(self.partitions_of(table, df)):
                empty_df = create_literal_table(self.spark, [], table.schema).drop(
                    *table.partition_by
                )
                empty_df.write.parquet(self._folder(table, partition), mode="overwrite")

    def insert_new(
        self, table: Table, df: DataFrame, key: Sequence[str]
    ) -> list[Partition]:
        """Append the rows whose key is not stored yet, and return the partitions present in ``df``.

        ``df`` is evaluated more than once, here and in the merge methods below.
        """
        df = self._admit(table, df)
        stored_df, partitions = self._near(
            table, df.select(*{*key, *table.partition_by})
        )
        if partitions:
            self._save(
                table, df.join(stored_df.select(*key), list(key), "left_anti"), "append"
            )
        return partitions

    def extend_groups(
        self, table: Table, df: DataFrame, by: Sequence[str]
    ) -> DataFrame:
        """Append the rows that are not stored yet, and return all rows of the groups in ``df``.

        This maintains a log used to recompute results for the groups affected by a batch.
        """
        df = self._admit(table, df)
        flagged_dfs = [
            self.read_matching(table, df.select(*by)).selectExpr(
                "*", "false AS is_new"
            ),
            df.selectExpr("*", "true AS is_new"),
        ]
        groups_df = materialize(
            union_all(flagged_dfs)
            .groupBy(*table.types)
            .agg(expr("every(is_new) AS is_new"))
        )
        self._save(table, groups_df.filter("is_new").drop("is_new"), "append")
        return groups_df.drop("is_new")

    def upsert(
        self, table: Table, df: DataFrame, key: Sequence[str]
    ) -> list[Partition]:
        """Upsert by key, keeping the highest ``seq``, and return the partitions present in ``df``.

        The key must include the partition columns and be unique in ``df``. Rows that are no newer
        than the stored ones do not trigger a write.
        """
        df = self._admit(table, df)
        stored_df, partitions = self._near(table, df.select(*key))
        if self.existing(table, partitions):
            versions_df = stored_df.select(
                *key, col("seq").alias("_stored_seq"), _FILE_COLUMN
            )
            joined_df = df.join(versions_df, list(key), "left")
            changes_df = materialize(
                joined_df.filter("(seq <= _stored_seq) IS NOT TRUE")
            )
            if files := self._files_of(changes_df):
                self._exchange(
                    table,
                    changes_df.select(*df.columns),
                    changes_df.select(*key),
                    files,
                )
        elif partitions:
            self._save(table, df, "append")
        return partitions

    def replace(self, table: Table, df: DataFrame, keys: DataFrame) -> None:
        """Replace the stored rows matching ``keys`` with ``df``, keeping all other rows."""
        df = self._admit(table, df)
        files = (
            self._files_of(self._matching(table, keys)) if self.exists(table) else set()
        )
        self._exchange(table, df, keys, files)

    def compact(self, table: Table) -> None:
        """Compact the small files left by appends, in every partition that has more than one."""
        self.recover(table)
        stored_df = self._scan(table)
        large_files = self._files_of(
            stored_df.groupBy(_FILE_COLUMN)
            .count()
            .filter(f"2 * count >= {ROWS_PER_FILE}")
        )
        small_files = defaultdict(list)
        for file in set(_list_input_files(table, stored_df)) - large_files:
            small_files[file.rpartition("/")[0]].append(file)
        if files := [
            file for group in small_files.values() if len(group) > 1 for file in group
        ]:
            self._swap(table, self.read_in_full(table, **{_FILE_COLUMN: files}), files)

    def _scan(self, table: Table) -> DataFrame:
        """Read all columns in declared order, plus each row's file path."""
        schema = StructType(
            [*StructType.fromDDL(table.schema), *self.extra_columns(table)]
        )
        if not self.exists(table):
            nulls = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return (
                self.spark.range(0).select(*nulls, lit("").alias(_FILE_COLUMN)).limit(0)
            )
        df = self.spark.read.schema(schema).parquet(self.path(table))
        extra_columns = f"* EXCEPT ({', '.join(table.types)})"
        encoded_path = (
            f"substring_index(_metadata.file_path, '/', {-1 - len(table.partition_by)})"
        )
        decoded_path = (
            f"url_decode(replace({encoded_path}, '+', '%2B')) AS {_FILE_COLUMN}"
        )
        return df.selectExpr(*table.types, extra_columns, decoded_path)

    def _near(self, table: Table, keys: DataFrame) -> tuple[DataFrame, list[Partition]]:
        """Return a scan pruned to the partitions and key ranges of ``keys``, and those partitions.

        Keys are hashed into buckets, and each bucket contributes a min/max range. A few keys
        therefore become point lookups, while many keys collapse into one wide range.
        """
        partition_columns = [
            name for name in table.partition_by if name in keys.columns
        ]
        key = col(table.cluster_by) if table.cluster_by in keys.columns else lit(0)
        buckets_df = keys.groupBy(pmod(F.hash(key), lit(NUM_KEY_RANGES))).agg(
            collect_set(struct(*partition_columns)).alias("partitions"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        buckets = buckets_df.collect()
        partitions = sorted(
            {tuple(partition) for row in buckets for partition in row.partitions}
        )
        ranges = [(row.low, row.high) for row in buckets if row.low is not None]
        predicate = expr(
            _build_partition_filter(partition_columns, partitions)
        ) & _build_key_range_filter(key, ranges)
        return self._scan(table).filter(predicate), partitions

    def _matching(self, table: Table, keys: DataFrame) -> DataFrame:
        if not self.exists(table):
            return self._scan(table)
        stored_df, _ = self._near(table, keys)
        return join_null_safe(
            stored_df,
            keys.distinct(),
            order_keys_by_cardinality(keys.columns),
            "left_semi",
        )

    def _files_of(self, df: DataFrame) -> set[str | None]:
        files_df = df.select(_FILE_COLUMN).distinct()
        return {file for (file,) in collect_small(files_df, "files", MAX_FILES)}

    def _exchange(
        self, table: Table, df: DataFrame, keys: DataFrame, files: set[str | None]
    ) -> None:
        """Insert ``df``, and rewrite ``files`` without the rows that match ``keys``."""
        if old_files := sorted(files - {None}):
            stored_df = self.read_in_full(table, **{_FILE_COLUMN: old_files})
            join_keys = order_keys_by_cardinality(keys.columns)
            unchanged_df = join_null_safe(
                stored_df, keys.distinct(), join_keys, "left_anti"
            )
            self._swap(table, union_all([unchanged_df, df]), old_files)
        else:
            self._save(table, df, "append")

    def _admit(self, table: Table, df: DataFrame) -> DataFrame:
        """Recover the table, evolve its schema if needed, and cast ``df`` to the table's types.

        Adding a column only updates metadata. Widening a type rewrites the table, since its Parquet
        files must agree on types; this can happen up to twice per column.
        """
        require_columns(df, table.partition_by, f"rows for table {table.name}")
        self.recover(table)
        if not table.extensible:
            return conform_types(df, CANONICAL_TYPES | table.types)
        df, current_fields = conform_types(df, table.types), self.extra_columns(table)
        merged_fields = merge_schema_fields(
            current_fields, [f for f in df.schema if f.name not in table.types]
        )
        if merged_fields[: len(current_fields)] != current_fields and self.exists(
            table
        ):
            stored_df = self.read_in_full(table)
            self._swap(
                table,
                widen_columns(stored_df, merged_fields),
                _list_input_files(table, stored_df),
                merged_fields,
            )
        elif merged_fields != current_fields:
            self._swap(table, None, [], merged_fields)
        return widen_columns(df, merged_fields)

    def _swap(
        self,
        table: Table,
        df: DataFrame | None,
        old_files: Sequence[str],
        columns: list[StructField] | None = None,
    ) -> None:
        """Replace ``old_files`` with ``df`` and save the ``columns`` metadata in one commit."""
        swap_manager = self._swaps(table)
        table_path = self.path(table)
        swap_dir = swap_manager.new_folder()
        old_paths = [f"{table_path}/{file}" for file in old_files]
        staged_moves = []
        if df is not None:
            self._save(table, df, "append", staging_dir := f"{swap_dir}/new")
            new_files = _list_input_files(
                table, self.spark.read.schema(table.schema).parquet(staging_dir)
            )
            staged_moves += [
                (f"{staging_dir}/{file}", f"{table_path}/{file}") for file in new_files
            ]
        if columns is not None:
            schema_path = self._columns_file(table)
            self.files.write_text(
                f"{swap_dir}/columns.json", StructType(columns).json()
            )
            old_paths += [schema_path] if self.files.exists(schema_path) else []
            staged_moves.append((f"{swap_dir}/columns.json", schema_path))
        swap_manager.commit(swap_dir, old_paths, staged_moves)

    def _save(
        self, table: Table, df: DataFrame, mode: str, path: str | None = None
    ) -> None:
        options = {
            "compression": "snappy",
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": ROWS_PER_FILE,
            # A unique attempt ID avoids committing files left behind by a killed write.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        # Both branches write one file per small partition and split large ones across tasks.
        if table.cluster_by:
            sort_columns = [*table.partition_by, table.cluster_by]
            scalar_columns = [
                name for name, dtype in table.types.items() if "<" not in dtype
            ]
            df = df.repartitionByRange(
                *sort_columns, F.hash(*scalar_columns)
            ).sortWithinPartitions(*sort_columns)
        else:
            df = df.hint("rebalance", *table.partition_by)
        writer = df.write.options(**options)
        writer.parquet(
            path or self.path(table), mode=mode, partitionBy=list(table.partition_by)
        )

    def _swaps(self, table: Table) -> FileSwapManager:
        return FileSwapManager(self.files, f"{self.root}/_merges/{table.name}")

    def _columns_file(self, table: Table) -> str:
        return f"{self.root}/_columns/{table.name}.json"

    def _folder(self, table: Table, partition: Partition) -> str:
        segments = [
            f"{column}={value}" for column, value in zip(table.partition_by, partition)
        ]
        return "/".join([self.path(table), *segments])


def _list_input_files(table: Table, df: DataFrame) -> list[str]:
    """Return the input files of ``df`` as paths relative to the table directory."""
    depth = len(table.partition_by) + 1
    return [unquote("/".join(file.split("/")[-depth:])) for file in df.inputFiles()]


def _build_partition_filter(
    partition_columns: Sequence[str], partitions: Collection[Partition]
) -> str:
    values = ", ".join(
        literal("/".join(map(str, partition))) for partition in partitions
    )
    partition_expr = f"concat_ws({', '.join([literal('/'), *partition_columns])})"
    return f"{partition_expr} IN ({values})" if partitions else "false"


def _build_key_range_filter(key: Column, ranges: list[tuple]) -> Column:
    """Build a predicate matching null or in-range keys that supports Parquet pushdown."""
    merged: list[list] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return reduce(or_, (key.between(low, high) for low, high in merged), key.isNull())
