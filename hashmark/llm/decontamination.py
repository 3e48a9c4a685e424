"""Detect benchmark contamination in a training corpus using suffix arrays.

Each corpus shard is indexed by the task that reads it, so no training text is shuffled. The smaller
benchmark is broadcast in bounded-size blocks, and each of its suffixes is searched for in every
shard. Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. They are
compared exactly, not by hash.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from hashmark.llm.batches import map_chunks, make_text_udf, estimate_num_shards
from hashmark.llm.corpus import drop_null_ids, materialize, select_texts, sanitize_text
from hashmark.llm.suffix_array import (
    NO_WORD,
    TEXT_END,
    Matches,
    search_suffixes,
    sort_suffixes,
)
from hashmark.llm.words import ALPHANUMERIC, Words, offsets, concat_ranges, split_words

WINDOW_WORDS = 10
# Approximate size of each broadcast benchmark block. Each block costs one pass over the corpus.
BLOCK_BYTES = 16 << 20

_REPORT_SCHEMA = """
    n_words long, longest_match long, leaks array<struct<start long, end long, item_id string>>
"""
_COVERED_WORDS_SQL = """
    aggregate(
        leaks,
        named_struct('words', 0L, 'reached', 0L),
        (seen, leak) -> named_struct(
            'words', seen.words + greatest(leak.end - greatest(leak.start, seen.reached), 0L),
            'reached', greatest(leak.end, seen.reached)),
        seen -> seen.words)
"""


class _BenchmarkBlock(NamedTuple):
    ids: pa.Array
    words: Words


class _ShardSearch:
    """A shard's suffix array and one benchmark block encoded with the shard's vocabulary.

    Texts on both sides are concatenated with a sentinel after each; positions include sentinels.
    """

    def __init__(self, texts: pa.Array, items: _BenchmarkBlock):
        words = split_words(texts, ALPHANUMERIC)
        self.n_words = words.counts()
        self.item_words = items.words.counts()
        self.text_starts, self.item_starts = offsets(self.n_words + 1), offsets(
            self.item_words + 1
        )
        self.item_of = np.repeat(np.arange(len(items.ids)), self.item_words + 1)

        self._words = np.insert(
            words.ids.astype(np.int64) + 1, words.bounds[1:], TEXT_END
        )
        self.order = sort_suffixes(self._words, self.item_words.max(initial=0))
        id_map = pc.add(
            pc.index_in(items.words.vocabulary, words.vocabulary), 1
        ).fill_null(NO_WORD)
        self._patterns = np.insert(
            id_map.to_numpy()[items.words.ids], items.words.bounds[1:], NO_WORD
        )

    def matches(self) -> Iterator[Matches]:
        return search_suffixes(self._words, self.order, self._patterns)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions in the concatenated texts to shard row indices and word offsets."""
        rows = np.searchsorted(self.text_starts, positions, "right") - 1
        return rows, positions - self.text_starts[rows]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report ``width``-word n-gram overlaps between documents and ``(item_id, text)`` items.

    Items shorter than ``width`` must match in full. Items with no words never match.

    Returns one row per ``doc_id`` with ``n_words``; ``leaks``, the zero-based, half-open word spans
    with their ``item_id``; ``n_hit``, the number of words covered by any leak; the distinct
    ``item_ids``, sorted lexicographically; ``longest_match``, the most consecutive words shared
    with any item, even if fewer than ``width``; and ``contaminated``.

    Null or empty text is never contaminated. Duplicate rows in either input count once, and rows
    with the same id are reported together. Items with a null id still flag documents but are
    omitted from ``item_ids``. Documents with a null id are dropped, as are any extra columns.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    search_fn = partial(_find_document_leaks, width)
    matches_df = _search_shards(
        docs_df, benchmark_df, search_fn, f"doc_id long, {_REPORT_SCHEMA}", block_bytes
    )
    merged_df = matches_df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.max("longest_match").alias("longest_match"),
        sort_array(flatten(collect_set("leaks"))).alias("leaks"),
    )
    return merged_df.selectExpr(
        "*",
        f"{_COVERED_WORDS_SQL} AS n_hit",
        "sort_array(array_distinct(array_compact(leaks.item_id))) AS item_ids",
        "size(leaks) > 0 AS contaminated",
    )


def decontaminate(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows with leaks (see ``find_contamination``) without a shuffle, keeping all columns."""
    clean_df = drop_null_ids(docs_df)
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark_df, block_bytes)
    ):
        report = make_text_udf(partial(_find_text_leaks, width, items), _REPORT_SCHEMA)(
            sanitize_text()
        )
        # Materialize between passes so that a task never holds multiple blocks at once.
        clean_df = (materialize(clean_df) if block_idx else clean_df).filter(
            F.size(report["leaks"]) == 0
        )
    return clean_df


def find_longest_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find each benchmark item's longest passage that appears verbatim in the corpus.

    Returns ``item_id``, the passage's ``length`` in words, its ``item_start``, and its ``start`` in
    ``doc_id``. Ties are broken by lowest ``item_start``, then ``doc_id``, then ``start``. Items
    that share no words with the corpus are omitted.
    """
    matches_df = _search_shards(
        docs_df,
        benchmark_df,
        _find_longest_item_matches,
        "item_id string, length long, item_start long, doc_id long, start long",
        block_bytes,
    )
    best = "min_by(struct(length, item_start, doc_id, start), (-length, item_start, doc_id, start))"
    return (
        matches_df.groupBy("item_id")
        .agg(expr(best).alias("best"))
        .select("item_id", "best.*")
    )


def _search_shards(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    search_fn: Callable[[_BenchmarkBlock, pa.RecordBatch], dict],
    ddl: str,
    block_bytes: int,
) -> DataFrame:
    result_dfs = (
        map_chunks(select_texts(docs_df), partial(search_fn, items), ddl)
        for items in _iter_benchmark_blocks(benchmark_df, block_bytes)
    )
    return reduce(DataFrame.unionByName, result_dfs)


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    num_blocks = estimate_num_shards(items_df, block_bytes)
    for block_idx in range(num_blocks):
        in_block = pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_idx
        block = items_df.filter(in_block).distinct().toArrow()
        yield _BenchmarkBlock(
            block["item_id"].combine_chunks(), split_words(block["text"], ALPHANUMERIC)
        )


def _find_document_leaks(
    width: int, items: _BenchmarkBlock, shard: pa.RecordBatch
) -> dict:
    return {"doc_id": shard["doc_id"], **_find_text_leaks(width, items, shard["text"])}


def _find_text_leaks(width: int, items: _BenchmarkBlock, texts: pa.Array) -> dict:
    search = _ShardSearch(texts, items)
    longest = np.zeros(len(search.order), np.int64)
    windows = [np.empty((0, 4), np.int64)]
    for length, suffixes, lows, highs in search.matches():
        # Ranges for a given match length are identical or disjoint, so deduplicate by lower bound.
        _, unique_idx = np.unique(lows, return_index=True)
        longest[
            search.order[concat_ranges(lows[unique_idx], (highs - lows)[unique_idx])]
        ] = length
        item_idx = search.item_of[suffixes]
        is_full_window = np.minimum(search.item_words[item_idx], width) == length
        windows.append(
            np.column_stack([item_idx, lows, highs, np.full_like(item_idx, length)])[
                is_full_window
            ]
        )

    item_idx, positions, lengths = _merge_windows(
        search, np.unique(np.concatenate(windows), axis=0)
    )
    rows, starts = search.locate(positions)
    leaks = pa.StructArray.from_arrays(
        [starts, starts + lengths, items.ids.take(item_idx)],
        ["start", "end", "item_id"],
    )
    return {
        "n_words": search.n_words,
        "longest_match": np.maximum.reduceat(longest, search.text_starts[:-1]),
        "leaks": pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), leaks
        ),
    }


def _merge_windows(search: _ShardSearch, windows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge each item's windows into (item index, position, length) spans, sorted by position."""
    item_idx, lows, highs, width = windows.T
    occurrences = highs - lows
    size = len(search.order)
    # Offset each item into a disjoint range so that one sweep merges the intervals of all items.
    starts = (
        np.repeat(item_idx, occurrences) * size
        + search.order[concat_ranges(lows, occurrences)]
    )
    ends = np.sort(starts + np.repeat(width, occurrences))
    starts.sort()
    is_span_start = starts > np.append(-1, ends)[:-1]
    lengths = ends[np.roll(is_span_start, -1)] - starts[is_span_start]
    item_idx, positions = np.divmod(starts[is_span_start], size)
    order = np.argsort(positions, kind="stable")
    return item_idx[order], positions[order], lengths[order]


def _find_longest_item_matches(items: _BenchmarkBlock, shard: pa.RecordBatch) -> dict:
    shard = shard.sort_by("doc_id")
    search = _ShardSearch(shard["text"], items)
    best = np.zeros((len(search.item_words), 4), np.int64)
    for length, suffixes, lows, highs in search.matches():
        item_idx, first_idx = np.unique(search.item_of[suffixes], return_index=True)
        best[item_idx] = np.column_stack(
            [np.full_like(lows, length), suffixes, lows, highs]
        )[first_idx]
    item_idx = np.flatnonzero(best[:, 0])
    lengths, suffixes, lows, highs = best[item_idx].T
    positions = [search.order[low:high].min() for low, high in zip(lows, highs)]
    rows, starts = search.locate(np.array(positions, np.int64))
    return {
        "item_id": items.ids.take(item_idx),
        "length": lengths,
        "item_start": suffixes - search.item_starts[item_idx],
        "doc_id": shard["doc_id"].take(rows),
        "start": starts,
    }
