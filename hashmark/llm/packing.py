"""Pack tokenised documents into training sequences of several context sizes.

Follows Yao et al., "Hierarchical Balance Packing" (2025): short documents go into short, cheaper
windows, long documents keep their context, and each step is load-balanced across devices.
"""

from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, concat, expr, lit, rpad

from hashmark.llm.batches import (
    ROWS_PER_BATCH,
    arrow_schema,
    assign_shards,
    release_memory,
    estimate_num_shards,
)
from hashmark.llm.corpus import select_texts
from hashmark.llm.tokenizing import encode, load_tokenizer

LENGTH_TIERS = (1024, 2048, 4096)
SHARD_BYTES = 16 << 20

_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    tier int, step_id long, device int, token_ids binary
"""
_LENGTH_KEY = attrgetter("length")


class Piece(NamedTuple):
    """A contiguous token span from one document. Pieces sort by length."""

    length: int
    document: int
    start: int


@dataclass
class Window:
    """A fixed-capacity training sequence that pieces are packed into."""

    size: int
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    @property
    def gap(self) -> int:
        return self.size - self.used

    @property
    def attention_cost(self) -> int:
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += piece.length

    def fill(self, pool: list[Piece]) -> None:
        """Greedily move the longest pieces that fit from the sorted pool into this window."""
        while num_fitting := bisect_right(pool, self.gap, key=_LENGTH_KEY):
            self.add(pool.pop(num_fitting - 1))

    def close(self, pool: list[Piece]) -> None:
        """Fill the remaining capacity, splitting only the shortest piece to keep others intact."""
        self.fill(pool)
        if self.gap and pool:
            length, doc_index, start = pool.pop(0)
            insort(pool, Piece(length - self.gap, doc_index, start + self.gap))
            self.add(Piece(self.gap, doc_index, start))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    tiers: Sequence[int] = LENGTH_TIERS,
    devices: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise the documents, append ``end_id`` to each and pack them into sequences.

    The only shuffle partitions the documents into shards of about ``shard_bytes`` of text. At most
    one sequence per shard is underfilled; the rest exactly match one of the ``tiers``. The result
    is independent of input order and partitioning, with ties broken by id.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``offset`` in sequence ``sequence_id`` of context size ``tier``, the
    ``step_id`` and ``device`` assigned to that sequence, and the ``token_ids`` as little-endian
    unsigned 32-bit integers.

    Null or empty text yields only the end token. Text longer than the largest tier is split into
    full windows and a remainder. Duplicate rows are packed separately. Rows with a null id and
    extra columns are dropped.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or devices < 1:
        raise ValueError("Packing needs positive tiers and at least one device")
    texts = select_texts(docs)
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    schema = arrow_schema(_PIECE_SCHEMA)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [("doc_id", "ascending"), ("text", "ascending")]
        shard = pa.Table.from_batches(batches).sort_by(sort_keys)
        tokens = encode(*tokenizer.value, shard["text"])
        for doc_index, ids in enumerate(tokens):
            tokens[doc_index] = np.append(ids, end_id).astype("<u4")
        steps = balance_steps(
            plan_windows(list(map(len, tokens)), tiers), tiers[-1], devices
        )
        base_id = shard["shard"][0].as_py() << 32
        piece_rows = _iter_piece_rows(
            steps, shard["doc_id"].to_pylist(), tokens, base_id
        )
        for batch in batched(piece_rows, ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    def pack_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_shard(batches)
        release_memory()

    shards = assign_shards(texts, estimate_num_shards(texts, shard_bytes))
    return shards.groupBy("shard").applyInArrow(pack_and_release, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``piece_lengths`` and ``token_ids`` padded to its tier."""
    padding = lit(pad_id.to_bytes(4, "little"))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    group_keys = ["sequence_id", "tier", "step_id", "device"]
    return (
        pieces.groupBy(*group_keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, length, token_ids))) AS pieces"
            )
        )
        .select(
            *group_keys,
            col("pieces.length").alias("piece_lengths"),
            rpad(token_ids, 4 * col("tier"), padding).alias("token_ids"),
        )
    )


def plan_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Bin-pack documents of the given lengths into windows. ``tiers`` must be ascending.

    Each piece belongs to the smallest tier that fits it. Starting from the largest tier, pack the
    tier's pieces longest first, fill spare capacity with whole pieces from smaller tiers, then
    split pieces to fill any space that remains.
    """
    pool = sorted(
        Piece(min(tiers[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    planned = []
    for smaller_size, size in reversed(list(pairwise([0, *tiers]))):
        boundary = bisect_right(pool, smaller_size, key=_LENGTH_KEY)
        pool, tier_pieces = pool[:boundary], pool[boundary:]
        windows = []
        while tier_pieces:
            windows.append(Window(size))
            windows[-1].fill(tier_pieces)
        for window in windows:
            window.fill(pool)
        for window in windows:
            window.close(pool)
        planned += [window for window in windows if not window.gap]
        planned += _consolidate_windows(
            [window for window in windows if window.gap], tiers
        )
    return planned


def _consolidate_windows(
    underfilled: list[Window], tiers: Sequence[int]
) -> Iterator[Window]:
    """Fill the fullest windows with pieces from the emptiest once no shorter pieces remain."""
    pending, pool = deque(sorted(underfilled, key=attrgetter("gap"))), []
    while pending:
        if not pool:
            pool = sorted(pending.pop().pieces)
            continue
        pending[0].close(pool)
        if not pending[0].gap:
            yield pending.popleft()
    if pool:
        last_window = Window(
            min(tier for tier in tiers if tier >= sum(map(_LENGTH_KEY, pool)))
        )
        last_window.fill(pool)
        yield last_window


def balance_steps(
    windows: list[Window], tokens_per_device: int, devices: int
) -> Iterator[tuple[int, int, Window]]:
    """Assign each window to a step and a device, balancing load to avoid stragglers.

    Each step contains windows of one tier with similar attention costs. They are assigned to
    devices in zigzag round-robin order to even out the remaining differences.
    """
    sorted_windows = sorted(
        windows, key=attrgetter("size", "attention_cost"), reverse=True
    )
    steps = (
        step
        for size, tier_windows in groupby(sorted_windows, attrgetter("size"))
        for step in batched(tier_windows, devices * (tokens_per_device // size))
    )
    for step_index, step in enumerate(steps):
        for position, window in enumerate(step):
            round_index, device = divmod(position, devices)
            yield step_index, (
                devices - 1 - device if round_index % 2 else device
            ), window


def _iter_piece_rows(
    steps: Iterator[tuple[int, int, Window]],
    doc_ids: list[int],
    tokens: list[np.ndarray],
    base_id: int,
) -> Iterator[dict]:
    for sequence_index, (step_index, device, window) in enumerate(steps):
        offset = 0
        for length, doc_index, start in window.pieces:
            yield {
                "doc_id": doc_ids[doc_index],
                "start": start,
                "length": length,
                "doc_tokens": len(tokens[doc_index]),
                "sequence_id": base_id + sequence_index,
                "offset": offset,
                "tier": window.size,
                "step_id": base_id + step_index,
                "device": device,
                "token_ids": tokens[doc_index][start : start + length].tobytes(),
            }
            offset += length
