"""Row numbers, ranks and running aggregates over groups of any size.

A plain window sorts each group in one task, so it is used only after checking that every group is
small. Otherwise the table is range-partitioned into slices of about equal size, regardless of
group boundaries. Windows run within a slice, and a group that spans slices is joined to the
partial aggregates of its other slices. Only one group can cross each slice boundary, so these
aggregates have fewer rows than there are slices and are safe to broadcast.

The input is read more than once, so it should be a stored or checkpointed table.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    count,
    desc,
    desc_nulls_last,
    spark_partition_id,
)

from hashmark.functions.sql import quote
from hashmark.operators.joins import join_null_safe
from hashmark.scratch import materialize

SLICE_COLUMN = "_slice"

# Maximum group size for a plain window.
ROWS_PER_WINDOW = 50_000
# Approximate maximum number of rows per slice, and therefore per task.
ROWS_PER_SLICE = 250_000

# An aggregate function ("sum", "min" or "max") and the SQL expression it is applied to.
Aggregate = tuple[str, str]

_COMBINE_TEMPLATES = {
    "sum": "{0} + coalesce({1}, 0)",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def has_large_group(df: DataFrame, by: Sequence[str]) -> bool:
    """Return whether any group has more than ``ROWS_PER_WINDOW`` rows."""
    return not df.groupBy(*by).count().filter(f"count > {ROWS_PER_WINDOW}").isEmpty()


def range_partition_groups(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """If any group is large, range-partition on ``by`` and ``order_by`` and add a slice ID.

    Range boundaries are sampled, so the result is checkpointed to keep them consistent across
    readers and retries after executor loss. Slices are sized by row count and get one task each:
    Spark would size tasks by compressed bytes, which underestimates a large group of similar rows.
    """
    if not has_large_group(df, by):
        return df
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = max(shuffle_partitions, math.ceil(df.count() / ROWS_PER_SLICE))
    sliced = df.repartitionByRange(num_slices, *by, *order_by).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    return materialize(sliced).repartitionById(num_slices, SLICE_COLUMN)


def _slice_window(sliced: DataFrame, by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*by, SLICE_COLUMN)
        if SLICE_COLUMN in sliced.columns
        else Window.partitionBy(*by)
    )


def add_row_number(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add ``name``, the 1-based row number within each group. ``order_by`` must leave no ties."""
    return add_row_number_to_slices(
        range_partition_groups(df, by, order_by), by, order_by, name
    )


def add_row_number_to_slices(
    sliced: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers as ``add_row_number`` does, to a stored table that is already sliced."""
    row_number = (
        F.row_number().over(_slice_window(sliced, by).orderBy(*order_by)).cast("bigint")
    )
    numbered = _merge_slice_aggregates(
        sliced.withColumn(name, row_number), sliced, by, {name: ("sum", "1")}
    )
    return numbered.drop(SLICE_COLUMN)


def rank_rows(
    df: DataFrame, by: Sequence[str], value_column: str, name: str, *, spread_by: str
) -> DataFrame:
    """Add ``name``, the rank within each group by ``value_column`` descending, with gaps after ties.

    ``spread_by`` is a secondary partitioning key that splits a skewed value across slices.
    """
    sort_order = desc_nulls_last(value_column)
    sliced = range_partition_groups(df, by, [sort_order, spread_by])
    rank = F.rank().over(_slice_window(sliced, by).orderBy(sort_order)).cast("bigint")
    # Offset the rank by the group's row count in preceding slices, then subtract the tied rows.
    with_offset = _merge_slice_aggregates(
        sliced.withColumn(name, rank), sliced, by, {name: ("sum", "1")}
    )
    return _merge_slice_aggregates(
        with_offset, sliced, [*by, value_column], {name: ("sum", "-1")}
    ).drop(SLICE_COLUMN)


def add_running_aggregates(
    sliced: DataFrame,
    by: Sequence[str],
    order_by: str,
    *,
    before: Mapping[str, Aggregate] | None = None,
    after: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly before, or strictly after, each row of a group.

    ``sliced`` is the result of ``range_partition_groups(df, by, [order_by])``, or a subset of it.
    Over an empty frame, ``sum`` is 0 and ``min`` and ``max`` are null. For ``lag(x)``, use the
    ``max`` of ``struct(order_by, x)`` in ``before``; for ``lead(x)``, use its ``min`` in ``after``.
    """
    frame_specs = [
        (aggs, sort_fn) for aggs, sort_fn in ((before, asc), (after, desc)) if aggs
    ]
    df = sliced
    for aggregates, direction in frame_specs:
        frame = _strictly_preceding(
            _slice_window(sliced, by).orderBy(direction(order_by))
        )
        df = df.withColumns(
            {
                name: F.expr(f"{func}({expr})").over(frame)
                for name, (func, expr) in aggregates.items()
            }
        )
    for aggregates, direction in frame_specs:
        sum_columns = [name for name, (func, _) in aggregates.items() if func == "sum"]
        df = _merge_slice_aggregates(
            df.fillna(0, sum_columns), sliced, by, aggregates, direction
        )
    return df


def _strictly_preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _merge_slice_aggregates(
    df: DataFrame,
    sliced: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    direction: Callable[[str], Column] = asc,
) -> DataFrame:
    """Combine each column in ``aggregates`` with its aggregate over the group's preceding slices."""
    if SLICE_COLUMN not in sliced.columns:
        return df
    frame = _strictly_preceding(
        Window.partitionBy(*by).orderBy(direction(SLICE_COLUMN))
    )
    slice_exprs = []
    preceding_exprs = []
    merged_columns = {}
    for name, (func, expr) in aggregates.items():
        slice_exprs.append(F.expr(f"{func}({expr}) AS {name}"))
        preceding_exprs.append(
            F.expr(f"{func}({name})").over(frame).alias(f"_earlier_{name}")
        )
        merged_columns[name] = F.expr(
            _COMBINE_TEMPLATES[func].format(name, f"_earlier_{name}")
        )
    preceding_aggregates = (
        sliced.groupBy(SLICE_COLUMN, *by)
        .agg(*slice_exprs)
        .select(
            SLICE_COLUMN,
            *by,
            *preceding_exprs,
            count(SLICE_COLUMN).over(frame).alias("_earlier_slices"),
        )
        .filter("_earlier_slices > 0")
    )
    joined = join_null_safe(
        df, broadcast(preceding_aggregates), [SLICE_COLUMN, *by], "left"
    )
    return joined.withColumns(merged_columns).selectExpr(*map(quote, df.columns))
