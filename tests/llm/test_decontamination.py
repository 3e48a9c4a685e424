import random
import re
from difflib import SequenceMatcher

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from hashmark.llm.suffix_array import sort_suffixes
from tests.llm.made_up import LONG_DOC_WORD_COUNT, EDGE_CASE_ROWS, ascii_lower, prose
from tests.support.frames import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_longest_match(left: list[str], right: list[str]) -> tuple[int, int, int]:
    return SequenceMatcher(None, left, right, autojunk=False).find_longest_match()


def brute_force_contamination(text: str, items: list[tuple], width: int) -> tuple:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item_words = tokenize(item)
        ngram_size = min(width, len(item_words))
        ngrams = [
            item_words[i : i + ngram_size]
            for i in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for i in range(len(words)):
            if words[i : i + ngram_size] in ngrams:
                matched_positions.update(range(i, i + ngram_size))
                matched_item_ids.add(str(item_id))
    max_match_length = max(
        find_longest_match(words, tokenize(item)).size for _, item in items
    )
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        max_match_length,
    )


@pytest.fixture(scope="module")
def crowded() -> tuple[list[tuple], list[tuple]]:
    """Generate documents and benchmark items from a tiny vocabulary so all match lengths occur."""
    rng = random.Random(3)

    def generate_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "A,", "b", "é", "É", "c_"], k=rng.randint(min_words, max_words)
            )
        )

    items = [(item_id % 25, generate_text(3, 12)) for item_id in range(30)]
    return [(doc_id, generate_text(0, 40)) for doc_id in range(80)], [
        *items,
        (90, None),
        (91, "?!"),
    ]


@given(st.lists(st.sampled_from([1, 2, 2**21]), max_size=60))
def test_sorts_suffixes_lexicographically(words):
    words = [*words, 0]
    suffix_array = sort_suffixes(np.array(words), depth=len(words))
    assert suffix_array.tolist() == sorted(
        range(len(words)), key=lambda start: words[start:]
    )


@pytest.mark.parametrize("block_bytes", [1_000, 1_000_000])
def test_matches_brute_force_regardless_of_block_size(
    corpus, frame, crowded, block_bytes
):
    docs, items = crowded
    report_df = find_contamination(
        corpus(docs).repartition(3),
        frame(ITEMS_SCHEMA, *items),
        width=5,
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(
        report_df, "doc_id", "n_words", "n_hit", "item_ids", "longest_match"
    ) == [(doc_id, *brute_force_contamination(text, items, 5)) for doc_id, text in docs]


def test_finds_longest_match_per_item(corpus, frame, crowded):
    docs, items = crowded[0], crowded[1][:25]
    expected = []
    for item_id, item in items:
        matches = (
            (find_longest_match(tokenize(item), tokenize(text)), doc_id)
            for doc_id, text in docs
        )
        negated_length, *location = min(
            (-m.size, m.a, doc_id, m.b) for m, doc_id in matches
        )
        expected.append((str(item_id), -negated_length, *location))
    matches_df = find_longest_matches(
        corpus(docs).repartition(3), frame(ITEMS_SCHEMA, *items)
    )
    assert collect_sorted_rows(matches_df) == sorted(expected)


def test_locates_leaks_and_removes_contaminated_documents(corpus, frame):
    item = "one two three four five six seven eight nine ten eleven"
    docs_df = corpus(
        [(1, f"So: {item.upper()}!"), (2, item.replace("two", "2")), (3, "a short-one")]
    )
    benchmark_df = frame(
        ITEMS_SCHEMA, (10, item), (9, item[4:]), (9, item[4:]), (None, "Short one")
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_hit",
        "item_ids",
        "leaks",
    ) == [
        (1, 11, ["10", "9"], [(1, 12, "10"), (2, 12, "9")]),
        (2, 0, [], []),
        (3, 2, [], [(1, 3, None)]),
    ]
    assert (
        decontaminate(docs_df, benchmark_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_word_repeated_in_document_and_item_yields_single_leak(corpus, frame):
    report_df = find_contamination(
        corpus([(1, "na " * 50_000)]), frame(ITEMS_SCHEMA, (1, "na " * 300))
    )
    assert collect_sorted_rows(report_df, "leaks", "longest_match") == [
        ([(0, 50_000, "1")], 300)
    ]


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, frame):
    long_doc_suffix = " ".join(EDGE_CASE_ROWS[-1][1].split()[-12:])
    benchmark_df = frame(ITEMS_SCHEMA, (1, long_doc_suffix), (2, prose("twice", 15)))
    assert collect_sorted_rows(
        find_contamination(odd_docs, benchmark_df), "doc_id", "n_words", "n_hit"
    ) == [
        (-5, 60, 15),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 1, 0),
        (2**63 - 1, LONG_DOC_WORD_COUNT, 12),
    ]
    assert (
        find_contamination(odd_docs, frame(ITEMS_SCHEMA))
        .filter("contaminated")
        .isEmpty()
    )
    assert collect_sorted_rows(decontaminate(no_docs, benchmark_df)) == []
