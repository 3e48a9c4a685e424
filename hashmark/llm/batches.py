"""Helpers for processing rows on Python workers in bounded-size batches."""

import ctypes
import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays derived from a text chunk use about 20x the chunk's size in memory.
CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64
# Maximum number of rows converted to or from Python objects at a time.
ROWS_PER_BATCH = 256


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    The Arrow and libc allocators each retain freed pages, and Spark reuses Python workers. Without
    this, a worker would hold the peak memory of both allocators until the application ends.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Return slices of whole texts. A slice may exceed ``chunk_bytes`` by less than its last row."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(*span) for span in pairwise(bounds)]


def make_text_udf(
    func: Callable[[pa.Array], dict], ddl: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that maps each non-null text to a struct.

    ``func`` takes a chunk of texts and returns one array per struct field.
    """
    schema = arrow_schema(ddl)

    @arrow_udf(StructType.fromDDL(ddl))
    def text_udf(texts: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(func(texts[chunk]), schema) for chunk in chunk_slices(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return text_udf


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], ddl: str
) -> DataFrame:
    """Chunk rows by ``text`` size and map each chunk to zero or more rows, without a shuffle."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]), schema)

    return df.mapInArrow(process_partition, ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dictionaries."""
    schema = arrow_schema(ddl)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
            for record in batch.slice(start, ROWS_PER_BATCH).to_pylist()
        )
        for results in batched(func(records), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return df.mapInArrow(process_partition, ddl)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Stream each group through ``func`` in sorted order. Groups do not need to fit in memory."""

    def process_groups(records: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(records, itemgetter(*keys)):
            yield from func(group)

    return map_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        ddl,
    )


def estimate_num_shards(texts_df: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards needed for a target shard size of ``shard_bytes``."""
    total_bytes = texts_df.agg(
        F.sum(octet_length("text").cast("long") + ROW_BYTES)
    ).first()[0]
    return max(1, math.ceil((total_bytes or 0) / shard_bytes))


def assign_shards(texts_df: DataFrame, num_shards: int) -> DataFrame:
    """Add and repartition by ``shard``, hashing the id to spread duplicates and skewed sources."""
    shard = pmod(xxhash64("doc_id"), lit(num_shards))
    return texts_df.withColumn("shard", shard).repartition("shard")
