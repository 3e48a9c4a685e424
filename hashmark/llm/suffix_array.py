"""Suffix array construction over word ids, and vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Sentinel that terminates each indexed text. All word ids are greater.
TEXT_END = 0
# Sentinel that terminates each pattern and also represents out-of-vocabulary words.
NO_WORD = -1


class Matches(NamedTuple):
    """Pattern suffixes whose first ``length`` words match, with their suffix array ranges."""

    length: int
    suffixes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def sort_suffixes(word_ids: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` words.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied (Larsson and
    Sadakane, "Faster suffix sorting", 2007). The first pass packs as many words as fit in one key.
    """
    size = len(word_ids)
    word_bits = max(1, int(word_ids.max(initial=0)).bit_length())
    prefix_len = 63 // word_bits
    padded = np.append(word_ids, np.zeros(prefix_len, np.int64))
    keys = sum(
        padded[i : i + size] << (word_bits * (prefix_len - 1 - i))
        for i in range(prefix_len)
    )

    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while True:
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffix_array[tied]] = (
            np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if prefix_len >= depth or not len(tied):
            return suffix_array
        starts = suffix_array[tied]
        keys = rank[starts] * (size + 1) + rank[np.minimum(starts + prefix_len, size)]
        prefix_len *= 2


def search_suffixes(
    word_ids: np.ndarray, suffix_array: np.ndarray, patterns: np.ndarray
) -> Iterator[Matches]:
    """Binary-search every suffix of ``patterns``, extending a word at a time until none matches."""
    suffixes = np.arange(len(patterns))
    lows = np.zeros_like(suffixes)
    highs = np.full_like(suffixes, len(suffix_array))
    length = 0
    while True:
        can_extend = patterns[suffixes + length] != NO_WORD
        suffixes = suffixes[can_extend]
        lows = lows[can_extend]
        highs = highs[can_extend]
        targets = patterns[suffixes + length]
        lows = _lower_bounds(word_ids[length:], suffix_array, targets, lows, highs)
        highs = _lower_bounds(word_ids[length:], suffix_array, targets + 1, lows, highs)
        has_match = lows < highs
        if not has_match.any():
            return
        length += 1
        suffixes = suffixes[has_match]
        lows = lows[has_match]
        highs = highs[has_match]
        yield Matches(length, suffixes, lows, highs)


def _lower_bounds(
    word_ids: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose word id is at least the target."""
    lows, highs = lows.copy(), highs.copy()
    pending = np.flatnonzero(lows < highs)
    while len(pending):
        midpoints = (lows[pending] + highs[pending]) // 2
        is_below = word_ids[suffix_array[midpoints]] < targets[pending]
        lows[pending[is_below]] = midpoints[is_below] + 1
        highs[pending[~is_below]] = midpoints[~is_below]
        pending = pending[lows[pending] < highs[pending]]
    return lows
