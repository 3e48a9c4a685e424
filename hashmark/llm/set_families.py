"""Cluster similar sets around pivots and split the clusters into blocks of bounded size."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from hashmark.llm.batches import map_groups
from hashmark.llm.corpus import materialize
from hashmark.llm.set_blocks import BLOCK_SCHEMA, JaccardThreshold, encode_blocks
from hashmark.operators.joins import join_dimension
from hashmark.operators.shaping import union_all

# Approximate limits on the number of sets and shingles in each slice of a pivot's cluster.
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 1 << 20


def build_cluster_blocks(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Assign every set to a block.

    Members of a large cluster that do not match its pivot may be near-duplicates of another text.
    These outliers are reclustered as long as each pass resolves at least 10% of the pending sets.
    """
    block_dfs = []
    n_pending = sets.count()
    is_outlier = expr("NOT core AND slices > 1")
    while True:
        blocks = materialize(_split_into_blocks(sets, threshold))
        outliers = blocks.filter(is_outlier).selectExpr(
            "explode(members.set_ids) AS set_id"
        )
        prev_n_pending = n_pending
        n_pending = outliers.count()
        if not 0 < n_pending <= 0.9 * prev_n_pending:
            return union_all([*block_dfs, blocks])
        block_dfs.append(blocks.filter(~is_outlier))
        sets = sets.join(outliers, "set_id", "left_semi")


def _choose_pivots(sets: DataFrame) -> DataFrame:
    """Assign each set the ``pivot_id`` of the most frequent sketch matching at least half its own.

    Edits change a few sketch positions at random, so the original text's sketch remains the most
    frequent, and even a very large group of near-duplicates converges on one pivot.
    """
    sketch_groups = (
        sets.groupBy("sketch")
        .agg(
            count("*").alias("n"),
            expr("max_by(set_id, (centrality, set_id))").alias("own_id"),
        )
        .withColumn("nominee", struct("n", "own_id", "sketch"))
    )
    sketch_values = sketch_groups.withColumn("value", explode("sketch"))
    top_candidates = sketch_values.groupBy("value").agg(
        F.max("nominee").alias("leader")
    )
    is_similar = "2 * size(array_intersect(sketch, leader.sketch)) >= size(sketch)"
    assignments = materialize(
        join_dimension(
            sketch_values.drop("nominee"), top_candidates, ["value"], "inner"
        )
        .groupBy("sketch", "own_id")
        .agg(
            expr(f"coalesce(max(if({is_similar}, leader, NULL)).own_id, own_id)").alias(
                "pivot_id"
            )
        )
    )
    # A set chosen as a pivot must stay in its own cluster.
    used_pivots = assignments.selectExpr(
        "pivot_id AS own_id", "true AS followed"
    ).distinct()
    pivots = assignments.join(used_pivots, "own_id", "left").selectExpr(
        "sketch", "if(followed, own_id, pivot_id) AS pivot_id"
    )
    set_sketches = sets.select("set_id", "size", "sketch")
    return join_dimension(set_sketches, pivots, ["sketch"], "inner").drop("sketch")


def _split_into_blocks(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Split sets into bounded blocks. ``family`` identifies a pivot's core or non-core members."""
    members = materialize(_choose_pivots(sets))
    n_slices_sql = (
        f"ceil(greatest(count(*) / {SETS_PER_BLOCK}, sum(size) / {SHINGLES_PER_BLOCK}))"
    )
    pivots = members.groupBy("pivot_id").agg(
        expr(f"least({n_slices_sql}, count(*))").alias("slices")
    )
    assignments = (
        join_dimension(
            members.filter("set_id != pivot_id"), pivots, ["pivot_id"], "inner"
        )
        .selectExpr(
            "set_id", "pivot_id", "slices", "pmod(xxhash64(set_id), slices) AS slice"
        )
        .union(
            pivots.select("pivot_id", "pivot_id", "slices", explode_slices("slices"))
        )
    )
    blocks = map_groups(
        join_dimension(
            assignments,
            sets.select("set_id", "copies", "size", "tokens"),
            ["set_id"],
            "inner",
        ),
        ["pivot_id", "slice"],
        [col("set_id") != col("pivot_id"), "set_id"],
        partial(encode_blocks, threshold),
        BLOCK_SCHEMA,
    )
    return blocks.withColumn("family", xxhash64("pivot_id", "core"))


def explode_slices(count_col: str) -> Column:
    """Generate one row per ``slice`` index, from 0 to ``count_col`` - 1."""
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1)).alias("slice")
