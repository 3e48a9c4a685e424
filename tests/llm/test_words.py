import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm.batches import ROW_BYTES, chunk_slices
from hashmark.llm.corpus import select_texts
from hashmark.llm.words import (
    ALPHANUMERIC,
    CASE_SENSITIVE,
    LOWER_CASED,
    HASH_MULTIPLIERS,
    rolling_hashes,
    mix_bits,
    split_words,
)
from tests.llm.made_up import ascii_lower, words_of
from tests.support.frames import collect_sorted_rows

TEXTS = st.lists(st.text("aZ9é \t\n\x0b\x00\x1c _😀", max_size=20), max_size=6)


def tokenize_texts(texts: list[str], alphabet: bytes) -> list[list[str]]:
    words = split_words(pa.array(texts, pa.string()), alphabet)
    tokens = words.vocabulary.take(words.ids).to_pylist()
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_tokenization_matches_regex_for_each_alphabet(texts):
    alphanumeric = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    assert tokenize_texts(texts, CASE_SENSITIVE) == [words_of(text) for text in texts]
    assert tokenize_texts(texts, LOWER_CASED) == [
        words_of(ascii_lower(text)) for text in texts
    ]
    assert tokenize_texts(texts, ALPHANUMERIC) == [
        alphanumeric.findall(ascii_lower(t)) for t in texts
    ]


@given(st.lists(st.integers(0, 2**64 - 1), min_size=3, max_size=12))
def test_rolling_hashes_match_direct_polynomial_evaluation(values):
    base = HASH_MULTIPLIERS[0]
    starts = np.arange(len(values) - 2)
    polynomial_hashes = [
        (a * base**2 + b * base + c) % 2**64
        for a, b, c in zip(values, values[1:], values[2:])
    ]
    actual = rolling_hashes(np.array(values, np.uint64), starts, starts + 3)
    assert actual.tolist() == mix_bits(np.array(polynomial_hashes, np.uint64)).tolist()


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["", "", "x" * 10 * ROW_BYTES, "", ""])
    assert chunk_slices(texts, 2 * ROW_BYTES) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 4),
        slice(4, 5),
    ]
    assert chunk_slices(texts[:0]) == []


def test_invalid_utf8_becomes_replacement_character(spark):
    # The bytes are deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert collect_sorted_rows(select_texts(docs)) == [(1, "a�b")]
