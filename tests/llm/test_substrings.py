import random
from collections import Counter

import pytest

from hashmark.llm.substrings import remove_repeated_passages
from tests.llm.made_up import LONG_DOC_WORD_COUNT, prose, words_of
from tests.support.frames import get_executed_plan, collect_sorted_rows


def brute_force_deduplicate(texts: list[str], width: int) -> list[list[str]]:
    tokenized = [words_of(text) for text in texts]
    windows = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)] for w in tokenized
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    deduplicated = []
    for words, doc_windows in zip(tokenized, windows):
        duplicate_positions = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(width)
        }
        deduplicated.append(
            [word for i, word in enumerate(words) if i not in duplicate_positions]
        )
    return deduplicated


@pytest.mark.parametrize("width", [1, 6])
def test_matches_brute_force_across_many_shards(corpus, width):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("abcAé", k=rng.randrange(40))) for _ in range(200)]
    deduplicated_df = remove_repeated_passages(
        corpus(enumerate(texts)), width=width, shard_bytes=900
    )
    actual = [
        words_of(text)
        for _, text in collect_sorted_rows(deduplicated_df, "doc_id", "text")
    ]
    assert actual == brute_force_deduplicate(texts, width)


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(corpus):
    docs = corpus(
        [(1, "one\ta b c d\ntwo  x y z"), (2, "a b  c d x y z three"), (3, "A b c")]
    )
    assert collect_sorted_rows(remove_repeated_passages(docs, width=3)) == [
        (1, "one\ttwo", 9, 7, [(1, 5), (6, 9)]),
        (2, "three", 8, 7, [(0, 7)]),
        (3, "A b c", 3, 0, []),
    ]


def test_windows_do_not_cross_document_boundaries(corpus):
    docs = corpus((doc_id, "a b") for doc_id in range(100))
    assert set(
        collect_sorted_rows(remove_repeated_passages(docs, width=3), "n_removed")
    ) == {(0,)}


def test_minimum_duplicate_length_equals_window_width(corpus):
    texts = [
        f"start{n} {prose(length, length)} end{n}"
        for n, length in enumerate([35, 35, 34, 34])
    ]
    deduplicated_df = remove_repeated_passages(corpus(enumerate(texts)))
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (0, 35),
        (1, 35),
        (2, 0),
        (3, 0),
    ]


def test_plan_reuses_shuffle_exchange(corpus):
    assert "ReusedExchange" in get_executed_plan(
        remove_repeated_passages(corpus([(1, prose(1, 50))]))
    )


def test_handles_edge_case_docs_and_empty_input(odd_docs, no_docs):
    assert collect_sorted_rows(
        remove_repeated_passages(odd_docs), "doc_id", "n_words", "n_removed"
    ) == [
        (-5, 60, 60),
        (-5, 60, 60),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 3, 0),
        (2**63 - 1, LONG_DOC_WORD_COUNT, 0),
    ]
    assert collect_sorted_rows(remove_repeated_passages(no_docs)) == []
