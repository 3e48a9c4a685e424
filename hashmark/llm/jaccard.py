"""Exact Jaccard similarity self-join on word shingles, grouped into connected components.

The join uses the two skipping techniques from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set
Relations in Exact Set Similarity Join" (2017):

1. Identical texts are deduplicated into one set. Shingles are sorted by ascending global frequency.
   Sets with too many unique shingles cannot match anything and are pruned, which removes most sets.
2. Each remaining set is assigned to a highly similar pivot and delta-encoded against it. Members
   that match their pivot form its core, and are connected without pairwise comparison.
3. Cores and the remaining members are added to a prefix index as clusters (the ``family`` column).
   Each token's posting list is partitioned into blocks by set size and token position, and a probe
   skips any block ruled out by its header.
4. Candidate cluster pairs are compared, deriving the members' results from those of their pivots.

Pivot selection is a heuristic that only affects performance, never the result.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from hashmark.llm.batches import map_rows
from hashmark.llm.corpus import materialize, exclude_documents
from hashmark.llm.set_blocks import COMPARISON_SCHEMA, JaccardThreshold, compare_blocks
from hashmark.llm.set_families import explode_slices, build_cluster_blocks
from hashmark.llm.shingle_sets import build_shingle_sets
from hashmark.operators.graphs import connected_components
from hashmark.operators.joins import join_dimension

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# Maximum ratio between ``size`` values, and between ``reach`` values, in a posting list block.
_INDEX_STEP = 1.1


def find_similar_groups(
    docs: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. A document's set holds the 64-bit
    hashes of its distinct ``width``-word shingles; a shorter text is a single shingle.

    Returns one row per ``doc_id`` with ``n_shingles`` and ``component_id``, the lowest id in its
    connected component. ``count_links`` adds ``n_links``, the exact number of documents it matches.
    This requires pairwise comparison within each core, which is quadratic in the core's size.

    A text without words has no shingles and matches nothing, not even another empty text. Rows that
    share an id are one document; if their texts differ, the one with the greatest SHA-256 is used.
    Rows with a null id and all other columns are dropped.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and percent must be from 1 to 100"
        )
    threshold = JaccardThreshold(percent)
    doc_to_set, sets = build_shingle_sets(docs, width, threshold)
    blocks = build_cluster_blocks(sets.filter("centrality IS NOT NULL"), threshold)
    edges = _find_similarity_edges(blocks, threshold, count_links)

    set_stats = sets.select("set_id", "size").join(
        _assign_components(blocks, edges), "set_id", "left"
    )
    columns = [
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, coalesce(component_id, set_id)) AS component_id",
    ]
    if count_links:
        degrees = edges.selectExpr("inline(degrees)").groupBy("set_id")
        set_stats = set_stats.join(
            degrees.agg(F.sum("links").alias("n")), "set_id", "left"
        )
        columns.append("if(size = 0, 0, copies - 1 + coalesce(n, 0)) AS n_links")
    return join_dimension(doc_to_set, set_stats, ["set_id"]).selectExpr(*columns)


def drop_near_duplicates(
    docs: DataFrame, *, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the lowest-id rows of each ``find_similar_groups`` group, preserving all columns."""
    groups = find_similar_groups(docs, width=width, percent=percent)
    return exclude_documents(
        docs, materialize(groups.filter("doc_id != component_id").select("doc_id"))
    )


def _find_candidate_cluster_pairs(blocks: DataFrame) -> DataFrame:
    """Return the cluster pairs that pass the prefix filter.

    A token's position in a set determines ``reach``, the size of the largest set it can match if no
    earlier token is shared. Two sets are candidates if each one's size is within the other's reach.
    The smaller set then has ``reach >= size``, so only those entries are indexed; all entries probe
    the index.
    """
    entries = (
        blocks.selectExpr("family", "slices", "prefix.*")
        .selectExpr("family", "slices", "inline(arrays_zip(token, size, reach))")
        .groupBy("token", "family", "slices")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
    )
    postings = entries.filter("reach >= size").selectExpr(
        "token",
        f"hash(floor(log({_INDEX_STEP}, size)), floor(log({_INDEX_STEP}, reach))) AS block",
        "family AS other",
        "slices AS other_slices",
        "size AS other_size",
        "reach AS other_reach",
    )
    headers = postings.groupBy("token", "block").agg(
        F.min("other_size").alias("least_size"),
        F.max("other_reach").alias("greatest_reach"),
        expr("if(count(*) = 1, min(other), NULL)").alias("only_family"),
    )
    probes = (
        entries.join(headers, "token")
        .filter(
            "least_size <= reach AND size <= greatest_reach AND NOT family <=> only_family"
        )
        .select("token", "block", "family", "slices", "size", "reach")
    )
    pair_expr = (
        "array(struct(family, slices), struct(other AS family, other_slices AS slices))"
    )
    return (
        probes.join(postings, ["token", "block"])
        .filter("family != other AND other_size <= reach AND size <= other_reach")
        .selectExpr(f"array_min({pair_expr}) AS a", f"array_max({pair_expr}) AS b")
        .distinct()
    )


def _find_similarity_edges(
    blocks: DataFrame, threshold: JaccardThreshold, all_edges: bool
) -> DataFrame:
    """Compare the first blocks of candidate clusters, then the remaining blocks where needed.

    Unless ``all_edges`` is set, skip comparisons between sets that are already connected: within a
    core, and between two cores whose first blocks matched.
    """
    is_singleton = "size(members.set_ids) = 1 AND slices = 1"
    self_pairs = (
        blocks.filter(
            f"has_indexed AND NOT ({is_singleton}) AND (NOT core OR {all_edges})"
        )
        .selectExpr("struct(family, slices) AS a", "struct(family, slices) AS b")
        .distinct()
    )
    pairs = materialize(_find_candidate_cluster_pairs(blocks).union(self_pairs))

    def compare(families: DataFrame, condition: str = "true") -> DataFrame:
        block_pairs = _block_pairs(blocks, families).filter(condition)
        return map_rows(
            block_pairs, partial(compare_blocks, threshold), COMPARISON_SCHEMA
        )

    first_slices = [col(side).withField("slices", lit(1)).alias(side) for side in "ab"]
    first_pass = materialize(
        compare(pairs.select(*first_slices, expr("bigint(NULL) AS pivots_margin")))
    )
    unresolved_pairs = (
        pairs.filter("a.slices > 1 OR b.slices > 1")
        .join(first_pass, expr("array(a.family, b.family) = families"), "left")
        .filter(f"cores_link IS NOT TRUE OR {all_edges}")
        .select("a", "b", "pivots_margin")
    )
    second_pass = compare(unresolved_pairs, "left.slice + right.slice > 0").filter(
        "size(degrees) > 0"
    )
    return first_pass.union(materialize(second_pass))


def _block_pairs(blocks: DataFrame, families: DataFrame) -> DataFrame:
    """Return the ``left``/``right`` block pairs within the margin bounds, partitioned by block."""

    def blocks_as(name: str) -> DataFrame:
        block = struct("family", "pivot_id", "core", "slice", "margin", "members")
        return blocks.select("family", "slice", block.alias(name))

    max_margins = blocks.groupBy("family").agg(F.max("margin").alias("best_margin"))
    return (
        families.join(max_margins, expr("b.family = family"))
        .select(
            "b", "pivots_margin", "best_margin", "a.family", explode_slices("a.slices")
        )
        .join(blocks_as("left"), ["family", "slice"])
        .filter("(pivots_margin + left.margin + best_margin < 0) IS NOT TRUE")
        .selectExpr(
            "left",
            "pivots_margin",
            "b.family",
            "explode(sequence(if(family = b.family, slice, 0), b.slices - 1)) AS slice",
        )
        .join(blocks_as("right"), ["family", "slice"])
        .filter("(pivots_margin + left.margin + right.margin < 0) IS NOT TRUE")
        .select("left", "right")
    )


def _assign_components(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` of every set in ``blocks``."""
    members = blocks.selectExpr(
        "pivot_id", "core", "explode(members.set_ids) AS set_id"
    )
    nodes = members.selectExpr("set_id", "if(core, pivot_id, set_id) AS node")
    components = connected_components(edges.selectExpr("inline(edges)"))
    set_components = materialize(
        join_dimension(nodes, components, ["node"]).selectExpr(
            "set_id", "coalesce(component, node) AS component"
        )
    )
    component_ids = set_components.groupBy("component").agg(
        F.min("set_id").alias("component_id")
    )
    return join_dimension(set_components, component_ids, ["component"], "inner").drop(
        "component"
    )
