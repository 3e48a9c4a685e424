"""Substring deduplication: remove passages that occur more than once anywhere in a corpus."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.llm.corpus import select_texts
from hashmark.llm.counting import SHARD_BYTES, ShardKeys, with_corpus_counts
from hashmark.llm.words import (
    CASE_SENSITIVE,
    HASH_MULTIPLIERS,
    coverage_mask,
    rolling_hashes,
    split_words,
    find_word_boundaries,
)

WINDOW_WORDS = 35

_RESULT_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start long, end long>>
"""


def remove_repeated_passages(
    docs: DataFrame, *, width: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    Words are split on ASCII whitespace and compared verbatim. Each window gets two Rabin-Karp
    hashes, one for partitioning and one for counting. Overlapping or adjacent duplicates merge into
    maximal intervals. All occurrences are removed, including the first, even within one document.

    Returns one row per input row: ``doc_id``, the remaining ``text`` with its original spacing,
    ``n_words``, ``n_removed``, and the ``removed`` intervals as zero-based, end-exclusive word
    offsets.

    Null or empty texts and those shorter than ``width`` words have nothing removed. Duplicate rows
    count like any other repeat. Rows with a null id and all other columns are dropped.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    return with_corpus_counts(
        select_texts(docs),
        partial(_hash_windows, width),
        partial(_remove_repeated_windows, width),
        _RESULT_SCHEMA,
        shard_bytes=shard_bytes,
    )


def _hash_windows(width: int, shard: pa.Table) -> ShardKeys:
    words = split_words(shard["text"])
    word_hashes = words.hashes()
    starts = words.window_starts(width)
    hashes, partition_keys = (
        rolling_hashes(word_hashes, starts, starts + width, base)
        for base in HASH_MULTIPLIERS[:2]
    )
    return ShardKeys(hashes, partition_keys, (shard, words, starts))


def _remove_repeated_windows(
    width: int, windows: ShardKeys, counts: np.ndarray
) -> dict:
    shard, words, starts = windows.context
    duplicate_starts = starts[counts > 1]
    removal_mask = coverage_mask(
        duplicate_starts, duplicate_starts + width, len(words.ids)
    )
    n_removed = words.total(removal_mask)
    texts = shard["text"].cast(pa.large_binary()).to_pylist()
    removed_intervals = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        doc_mask = removal_mask[words.bounds[row] : words.bounds[row + 1]]
        intervals = np.flatnonzero(
            np.diff(doc_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        removed_intervals[row] = list(map(tuple, intervals.tolist()))
        texts[row] = _remove_word_intervals(texts[row], intervals)
    return {
        "doc_id": shard["doc_id"],
        "text": texts,
        "n_words": words.counts(),
        "n_removed": n_removed,
        "removed": removed_intervals,
    }


def _remove_word_intervals(text: bytes, intervals: np.ndarray) -> bytes:
    """Remove each word interval along with its trailing whitespace."""
    starts, _ = find_word_boundaries(text.translate(CASE_SENSITIVE))
    bounds = [0, *np.append(starts, len(text))[intervals.ravel()], len(text)]
    return b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    ).rstrip()
