from functools import cache

from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm.alignment import (
    common_blocks,
    longest_common_subsequence,
    patience_diff,
)

LINES = st.lists(st.integers(0, 5), max_size=25)


def assert_aligned(left: list, right: list, pairs: list[tuple[int, int]]) -> None:
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        i < next_i and j < next_j for (i, j), (next_i, next_j) in zip(pairs, pairs[1:])
    )


@given(LINES, LINES)
def test_common_subsequence_has_maximum_length(left, right):
    @cache
    def lcs_length(i: int, j: int) -> int:
        if i == len(left) or j == len(right):
            return 0
        return max(
            lcs_length(i + 1, j),
            lcs_length(i, j + 1),
            lcs_length(i + 1, j + 1) + (left[i] == right[j]),
        )

    pairs = longest_common_subsequence(left, right)
    assert_aligned(left, right, pairs)
    assert len(pairs) == lcs_length(0, 0)


@given(LINES, LINES)
def test_patience_diff_finds_match_when_inputs_share_a_line(left, right):
    pairs = patience_diff(left, right)
    assert_aligned(left, right, pairs)
    assert bool(pairs) == bool(set(left) & set(right))


def test_patience_diff_prefers_unique_line_over_repeated_lines():
    left, right = [7, 0, 0, 0], [0, 0, 0, 7]
    assert patience_diff(left, right) == [(0, 3)]
    assert longest_common_subsequence(left, right) == [(1, 0), (2, 1), (3, 2)]


@given(LINES, LINES)
def test_common_blocks_are_contiguous_in_both_inputs_and_cover_all_shared_lines(
    left, right
):
    shared_indices = [i for i, line in enumerate(left) if line in right]
    blocks = list(common_blocks(left, right, shared_indices))
    assert all(
        bytes(left[block.start : block.stop]) in bytes(right) for block in blocks
    )
    assert sorted({i for block in blocks for i in block}) == shared_indices


def test_long_reversed_input_is_aligned_line_by_line():
    lines = list(range(20_000))
    assert (
        sorted(block.start for block in common_blocks(lines, lines[::-1], lines))
        == lines
    )
