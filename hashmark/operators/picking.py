"""Select the first, latest or top-N rows of each group.

Each operator reduces its groups within the input partitions, before the shuffle, so a skewed key
costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from hashmark.functions.sql import quote
from hashmark.operators.joins import order_keys_by_cardinality

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Tied rows must be duplicates."""
    return _one_per_key(df, keys, order_by, "min_by")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Tied rows must be duplicates."""
    return _one_per_key(df, keys, order_by, "max_by")


def _one_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregating each column separately, instead of a single struct, lets Spark prune unused
    # columns and use hash aggregation when the remaining ones are numeric.
    sort_key = (
        quote(order_by[0])
        if len(order_by) == 1
        else f"struct({', '.join(map(quote, order_by))})"
    )
    value_cols = [quote(name) for name in df.columns if name not in keys]
    aggregates = [
        expr(f"{agg_func}({name}, {sort_key}) AS {name}") for name in value_cols
    ]
    return (
        df.groupBy(*order_keys_by_cardinality(keys))
        .agg(*aggregates)
        .selectExpr(*map(quote, keys), *value_cols)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``."""

    def rank_and_limit(input_df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(
            f"{quote(rank_col)} <= {limit}"
        )

    # Spark pushes the group limit down to each input partition, but only up to a threshold.
    if limit >= int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        with_partition_id = df.withColumn("_part", spark_partition_id())
        df = rank_and_limit(with_partition_id, [*keys, "_part"]).drop("_part", rank_col)
    return rank_and_limit(df, keys)
