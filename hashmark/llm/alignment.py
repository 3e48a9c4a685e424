"""Sequence alignment over line hashes. An alignment is an increasing list of index pairs."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np

Pair = tuple[int, int]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[Pair]:
    """Compute a longest common subsequence (LCS) alignment in linear space (Hirschberg, 1975)."""
    return _align(left, right, _find_hirschberg_split)


def patience_diff(left: Sequence[int], right: Sequence[int]) -> list[Pair]:
    """Anchor on lines that are unique in both sequences, then recursively align the gaps.

    Gaps with no such line fall back to longest common subsequence.
    """
    return _align(
        left,
        right,
        lambda a, b: _find_unique_anchors(a, b) or _find_hirschberg_split(a, b),
    )


def index_line_positions(lines: Sequence[int]) -> dict[int, list[int]]:
    """Map each line hash to its positions in ascending order."""
    positions = defaultdict(list)
    for position, line in enumerate(lines):
        positions[line].append(position)
    return dict(positions)


def common_blocks(
    left: Sequence[int], right: Sequence[int], wanted: list[int]
) -> Iterator[range]:
    """Yield blocks of ``left`` also in ``right``, covering the shared-line indices in ``wanted``.

    Each line aligned by patience diff is extended to its maximal matching block. A diff preserves
    the order of both sequences, so it misses moved or repeated blocks. Uncovered indices are
    therefore split in half and realigned, which takes a logarithmic number of passes.
    """
    right_positions, covered, pending = index_line_positions(right), set(), [wanted]
    while pending:
        left_idx = [i for i in pending.pop() if i not in covered]
        right_idx = sorted(
            j for line in {left[i] for i in left_idx} for j in right_positions[line]
        )
        for i, j in patience_diff(
            [left[i] for i in left_idx], [right[j] for j in right_idx]
        ):
            if left_idx[i] not in covered:
                block = _extend_match(left, right, left_idx[i], right_idx[j])
                covered.update(block)
                yield block
        rest = [i for i in left_idx if i not in covered]
        pending += filter(None, (rest[len(rest) // 2 :], rest[: len(rest) // 2]))


def _extend_match(left: Sequence[int], right: Sequence[int], i: int, j: int) -> range:
    start, end, shift = i, i + 1, j - i
    while start > max(0, -shift) and left[start - 1] == right[start - 1 + shift]:
        start -= 1
    while end < min(len(left), len(right) - shift) and left[end] == right[end + shift]:
        end += 1
    return range(start, end)


def _align(
    left: Sequence[int],
    right: Sequence[int],
    split_fn: Callable[[list, list], list[Pair]],
) -> list[Pair]:
    """Match common prefixes and suffixes, then split the remainder with ``split_fn`` and repeat."""
    pairs = []
    segments = [(range(len(left)), range(len(right)))]
    while segments:
        left_idx, right_idx = segments.pop()
        common = {left[i] for i in left_idx} & {right[j] for j in right_idx}
        left_idx = [i for i in left_idx if left[i] in common]
        right_idx = [j for j in right_idx if right[j] in common]
        for _ in ("tail", "head"):
            while left_idx and right_idx and left[left_idx[-1]] == right[right_idx[-1]]:
                pairs.append((left_idx.pop(), right_idx.pop()))
            left_idx.reverse()
            right_idx.reverse()
        if len(left_idx) == 1:
            pairs += [
                (left_idx[0], j) for j in right_idx if right[j] == left[left_idx[0]]
            ][:1]
        elif left_idx and right_idx:
            splits = split_fn(
                [left[i] for i in left_idx], [right[j] for j in right_idx]
            )
            for (i, j), (next_i, next_j) in pairwise(
                [(0, 0), *splits, (len(left_idx), len(right_idx))]
            ):
                segments.append((left_idx[i:next_i], right_idx[j:next_j]))
    return sorted(pairs)


def _find_hirschberg_split(left: list[int], right: list[int]) -> list[Pair]:
    """Return the split point where an LCS alignment crosses the midpoint of ``left``."""
    middle = len(left) // 2
    right_array = np.array(right)
    prefix_lengths = _lcs_lengths(left[:middle], right_array)
    suffix_lengths = _lcs_lengths(left[middle:][::-1], right_array[::-1])[::-1]
    return [(middle, int(np.argmax(prefix_lengths + suffix_lengths)))]


def _lcs_lengths(left: list[int], right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths


def _find_unique_anchors(left: list[int], right: list[int]) -> list[Pair]:
    """Return splits around the longest increasing subsequence of lines unique on both sides."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    right_pos = {
        line: j
        for j, line in enumerate(right)
        if left_counts[line] == right_counts[line] == 1
    }
    # Patience sorting: track the smallest tail of an increasing subsequence of each length.
    tails, chains = [], []
    for i, line in enumerate(left):
        if line in right_pos:
            pile = bisect_left(tails, right_pos[line])
            tails[pile : pile + 1] = [right_pos[line]]
            chains[pile : pile + 1] = [
                (i, right_pos[line], chains[pile - 1] if pile else None)
            ]
    splits, chain = [], chains[-1] if chains else None
    while chain:
        i, j, chain = chain
        splits += [(i + 1, j + 1), (i, j)]
    return splits[::-1]
