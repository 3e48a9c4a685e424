"""Convert the distinct texts of a corpus to sets of word shingles, ordered rarest first."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sha2, unhex

from hashmark.llm.corpus import materialize, select_texts
from hashmark.llm.counting import ShardKeys, with_corpus_counts
from hashmark.llm.set_blocks import JaccardThreshold
from hashmark.llm.words import LOWER_CASED, offsets, mix_bits, split_words, segment_sums
from hashmark.operators.joins import join_dimension

_SKETCH_SEEDS = mix_bits(np.arange(1, 17)) | np.uint64(1)


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-``set_id`` mapping, and the sets with their ``copies`` and ``size``.

    A set with enough shared shingles to be a match candidate also has those shingles as ``tokens``,
    their MinHash ``sketch``, and a ``centrality`` that increases with their corpus frequency.
    """
    texts = select_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    doc_to_set = materialize(_group_exact_duplicates(texts))
    return doc_to_set, materialize(
        _build_ordered_sets(texts, doc_to_set, width, threshold)
    )


def _group_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Map each id to a ``set_id`` (the lowest id with the same text) and a count of ``copies``."""
    digests = texts.groupBy("doc_id").agg(F.max("digest").alias("digest"))
    duplicate_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"), count("*").alias("copies")
    )
    return join_dimension(digests, duplicate_groups, ["digest"], "inner")


def _build_ordered_sets(
    texts: DataFrame, doc_to_set: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    # These marker rows land in the same shard as their texts, which avoids joining the texts.
    canonical_docs = doc_to_set.filter("doc_id = set_id").select(
        "doc_id", "digest", "copies"
    )
    # The join is exact under any consistent token order, so approximate counts are sufficient.
    return with_corpus_counts(
        texts.unionByName(canonical_docs, allowMissingColumns=True),
        partial(_extract_shingles, width),
        partial(_order_rarest_first, threshold),
        "set_id long, copies long, size long, tokens binary, sketch array<long>, centrality double",
        sent_as=np.uint32,
    )


def _extract_shingles(width: int, shard: pa.Table) -> ShardKeys:
    """Return the distinct shingle hashes of each canonical document."""
    canonical_docs, texts = (
        shard.filter(shard[name].is_valid()) for name in ("copies", "text")
    )
    row_by_digest = {
        digest: row for row, digest in enumerate(texts["digest"].to_pylist())
    }
    rows = np.array(
        [row_by_digest[digest] for digest in canonical_docs["digest"].to_pylist()],
        np.int64,
    )
    hashes, bounds = split_words(texts["text"].take(rows), LOWER_CASED).shingles(width)
    for start, end in zip(bounds, bounds[1:]):
        hashes[start:end].sort()
    is_first = hashes != np.roll(hashes, 1)
    is_first[bounds[:-1][np.diff(bounds) > 0]] = True
    hashes = hashes[is_first]
    return ShardKeys(
        hashes,
        hashes >> np.uint64(32),
        (canonical_docs, segment_sums(is_first, bounds)),
    )


def _order_rarest_first(
    threshold: JaccardThreshold, shingles: ShardKeys, counts: np.ndarray
) -> dict:
    canonical_docs, sizes = shingles.context
    bounds = offsets(sizes)
    is_candidate = (sizes > 0) & (
        segment_sums(counts > 1, bounds) >= threshold.least_overlap(sizes)
    )
    columns = {name: [None] * len(sizes) for name in ("tokens", "sketch", "centrality")}
    for row in np.flatnonzero(is_candidate):
        span = slice(bounds[row], bounds[row + 1])
        is_shared = counts[span] > 1
        tokens = shingles.hashes[span][is_shared][
            np.argsort(counts[span][is_shared], kind="stable")
        ]
        columns["tokens"][row] = tokens.tobytes()
        columns["sketch"][row] = [
            (tokens * seed).view(np.int64).min() for seed in _SKETCH_SEEDS
        ]
        columns["centrality"][row] = np.log(counts[span]).mean()
    return {
        "set_id": canonical_docs["doc_id"],
        "copies": canonical_docs["copies"],
        "size": sizes,
        **columns,
    }
