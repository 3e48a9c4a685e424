"""Count per-word hashes across a corpus and join the counts back to each document.

One row per hash would shuffle several times the corpus size. Instead, documents are sharded and
each shard sends its distinct hashes, packed as binary, to the buckets that aggregate them. Buckets
return only counts, in request order. Deduplicating within each shard also limits skew: even a
passage shared by a third of the corpus contributes each hash at most once per shard.
"""

import math
from collections.abc import Callable
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.llm.batches import arrow_schema, assign_shards, estimate_num_shards
from hashmark.llm.words import offsets

SHARD_BYTES = 4 << 20
# Buckets hold no text, so each can fit more than one shard's worth of hashes.
SHARDS_PER_BUCKET = 2

_COUNT_DTYPE = np.uint32


class ShardKeys(NamedTuple):
    """The keys to count for one shard. Equal ``hashes`` must have equal ``routes``.

    The route is the partition key that selects the bucket. A route independent of the hash
    increases the effective hash width, more so as the corpus grows: a hash can only collide with
    the roughly one million others in its bucket.
    """

    hashes: np.ndarray
    routes: np.ndarray
    context: Any


class _CountRequest(NamedTuple):
    """A shard's distinct hashes and local counts, sorted by bucket."""

    buckets: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    place_of_key: np.ndarray


def with_corpus_counts(
    texts_df: DataFrame,
    key_fn: Callable[[pa.Table], ShardKeys],
    finalize_fn: Callable[[ShardKeys, np.ndarray], dict],
    ddl: str,
    *,
    sent_as: type = np.uint64,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Apply ``finalize_fn`` to each shard's keys and their corpus-wide counts to produce rows.

    ``sent_as`` is the dtype of the shuffled hashes. A narrower dtype reduces shuffle size, but
    collisions may cause occasional overcounting. Hashes are never undercounted, and equal hashes
    always get equal counts. Counts saturate at 2**32 - 1.
    """
    parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
    num_shards = max(estimate_num_shards(texts_df, shard_bytes), parallelism)
    num_buckets = math.ceil(num_shards / SHARDS_PER_BUCKET)
    schema = arrow_schema(ddl)

    def count_shard(shard: pa.Table) -> pa.Table:
        request = _build_count_request(key_fn(shard), num_buckets)
        bucket_ids, bucket_starts = np.unique(request.buckets, return_index=True)
        bounds = np.append(bucket_starts, len(request.hashes))
        return pa.table(
            {
                "bucket": bucket_ids.astype(np.int64),
                "shard": pa.repeat(shard["shard"][0], len(bucket_ids)),
                "hashes": _pack(request.hashes.astype(sent_as), bounds),
                "counts": _pack(request.counts.astype(_COUNT_DTYPE), bounds),
            }
        )

    def aggregate_bucket(requests: pa.Table) -> pa.Table:
        hashes, bounds = _unpack(requests["hashes"], sent_as)
        _, inverse = np.unique(hashes, return_inverse=True)
        totals = np.bincount(inverse, _unpack(requests["counts"], _COUNT_DTYPE)[0])
        counts = np.minimum(totals, np.iinfo(_COUNT_DTYPE).max).astype(_COUNT_DTYPE)[
            inverse
        ]
        return requests.select(["bucket", "shard"]).append_column(
            "counts", _pack(counts, bounds)
        )

    def finalize_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        keys = key_fn(shard)
        counts, _ = _unpack(responses.sort_by("bucket")["counts"], _COUNT_DTYPE)
        return pa.table(
            finalize_fn(
                keys, counts[_build_count_request(keys, num_buckets).place_of_key]
            ),
            schema,
        )

    by_shard = assign_shards(texts_df, num_shards).groupBy("shard")
    responses_df = (
        by_shard.applyInArrow(
            count_shard, "bucket long, shard long, hashes binary, counts binary"
        )
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "bucket long, shard long, counts binary")
    )
    return by_shard.cogroup(responses_df.groupBy("shard")).applyInArrow(
        finalize_shard, ddl
    )


def _build_count_request(keys: ShardKeys, num_buckets: int) -> _CountRequest:
    hashes, inverse, counts = np.unique(
        keys.hashes, return_inverse=True, return_counts=True
    )
    bucket_ids = np.empty(len(hashes), np.min_scalar_type(num_buckets))
    bucket_ids[inverse] = keys.routes % np.uint64(num_buckets)
    order = np.argsort(bucket_ids, kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return _CountRequest(
        bucket_ids[order], hashes[order], counts[order], ranks[inverse]
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(
        [values[start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
    )


def _unpack(packed: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    buffers = packed.to_pylist()
    bounds = offsets([len(buffer) for buffer in buffers]) // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(buffers), dtype), bounds
