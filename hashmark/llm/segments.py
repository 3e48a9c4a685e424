"""Find high-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    ``lower`` is the index of the last preceding candidate with a smaller ``before``, or -1.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(steps: Iterable[tuple[int, float, float]]) -> list[Segment]:
    """Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999).

    ``steps`` holds each positive score's position and the cumulative sums before and after it,
    which also account for non-positive scores. A segment is not extended across a span that sums
    to exactly zero.
    """
    stack = []
    for position, before, after in steps:
        start = position
        while True:
            lower_index = len(stack) - 1
            while lower_index >= 0 and stack[lower_index].before >= before:
                lower_index = stack[lower_index].lower
            if lower_index < 0 or stack[lower_index].after >= after:
                break
            start = stack[lower_index].start
            before = stack[lower_index].before
            del stack[lower_index:]
        stack.append(_Candidate(start, position + 1, before, after, lower_index))
    return [Segment(seg.start, seg.end, seg.after - seg.before) for seg in stack]


def combined_surprisal(normalised_scores: Sequence[float]) -> float:
    """Return the negative log-probability that random text has segments scoring at least this high.

    A normalised score is a segment's score minus the log of the search space size, so the maximum
    for random text follows the standard Gumbel distribution. The top r scores sum to at least T
    with a probability of about exp(-T) T^(r-1) / (r! (r-1)!) (Karlin and Altschul, 1993). The most
    significant r is used, with the probability doubled for each additional segment to correct for
    multiple testing.
    """
    sorted_scores = sorted(normalised_scores, reverse=True)
    if not sorted_scores:
        return 0.0
    best = _gumbel_surprisal(sorted_scores[0])
    total = sorted_scores[0]
    for count, score in enumerate(sorted_scores[1:], 2):
        total += score
        # The approximation is only valid in the tail of the distribution.
        if total > count:
            log_factorials = math.lgamma(count + 1) + math.lgamma(count)
            best = max(best, total + log_factorials - (count - 1) * math.log(2 * total))
    return best


def _gumbel_surprisal(score: float) -> float:
    return score if score > 30 else float(-np.log(-np.expm1(-np.exp(-score))))
