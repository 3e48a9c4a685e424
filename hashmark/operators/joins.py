"""Equi-join helpers for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.sql import quote

NUM_SALT_BUCKETS = 16

# Key columns with only a few distinct values.
LOW_CARDINALITY_KEYS = frozenset({"season", "week", "position", "source", "teams"})


def order_keys_by_cardinality(keys: Sequence[str]) -> list[str]:
    """Put low-cardinality keys last, as Spark sorts quickly on the first key but slowly on ties."""
    return sorted(keys, key=LOW_CARDINALITY_KEYS.__contains__)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the input, so neither side is broadcast.

    The planner estimates size from the compressed source files and ignores the rows expanded from
    them. It estimates millions of projections at a few megabytes, even after a checkpoint, and
    would otherwise collect them all on the driver.
    """
    return df.hint("merge")


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension with only a few rows per key.

    Adaptive query execution broadcasts the dimension if it is small at runtime, and otherwise
    splits the skewed fact partitions. Splitting requires both sides to come directly from a
    shuffle. A dimension just aggregated on the same keys does not, so the rebalance hint adds one.
    """
    rebalanced = dimension.hint("rebalance")
    if null_safe:
        return join_null_safe(facts, rebalanced, order_keys_by_cardinality(keys), how)
    return facts.join(rebalanced, order_keys_by_cardinality(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Perform a salted, null-safe inner join on low-cardinality keys.

    ``large_df`` is salted by a hash of ``salt_by``, and ``small_df`` is replicated for every salt.
    """
    salted = large_df.withColumn(
        "_salt", expr(f"pmod(hash({quote(salt_by)}), {NUM_SALT_BUCKETS})")
    )
    replicated = small_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")
