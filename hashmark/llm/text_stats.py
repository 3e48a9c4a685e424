"""Text quality statistics that measure how closely a text resembles prose."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.words import (
    Words,
    coverage_mask,
    rolling_hashes,
    mix_bits,
    split_words,
    segment_sums,
)

REPEAT_WINDOW_WORDS = 5

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Full stops, question and exclamation marks of the Latin, CJK, Arabic and Devanagari scripts.
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""

BASE_STATISTICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


class Lines(NamedTuple):
    """Flattened lines of a batch of texts. ``bounds[i:i + 2]`` is the line range of text ``i``."""

    texts: pa.Array
    words: Words
    bounds: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line integer or boolean values for each text."""
        return segment_sums(values, self.bounds)

    def matching(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self.texts, pattern).to_numpy(
            zero_copy_only=False
        )

    def words_by_text(self) -> Words:
        return self.words._replace(bounds=self.words.bounds[self.bounds])

    def repeats(self) -> np.ndarray:
        """Return a mask of non-blank lines that duplicate an earlier line in the same text."""
        text_indices = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        line_ids = self.texts.dictionary_encode().indices.to_numpy()
        is_duplicate = self.words.counts() > 0
        is_duplicate[np.unique(text_indices << 32 | line_ids, return_index=True)[1]] = (
            False
        )
        return is_duplicate


def split_lines(texts: pa.Array) -> Lines:
    lines = pc.split_pattern(texts, "\n")
    return Lines(lines.values, split_words(lines.values), lines.offsets.to_numpy())


def count_characters(words: Words) -> np.ndarray:
    """Count the Unicode code points in each text's words."""
    return words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.ids])


def count_in_words(words: Words, pattern: str) -> np.ndarray:
    """Count regex matches per text, searching each word separately."""
    return words.total(
        pc.count_substring_regex(words.vocabulary, pattern).to_numpy()[words.ids]
    )


def in_repeated_window(words: Words, width: int = REPEAT_WINDOW_WORDS) -> np.ndarray:
    """Return a mask of words covered by an n-gram of ``width`` words that repeats in its text."""
    starts = words.window_starts(width)
    hashes = rolling_hashes(mix_bits(words.ids + 1), starts, starts + width)
    keys = hashes + mix_bits(words.owners()[starts])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    duplicate_starts = starts[counts[inverse] > 1]
    return coverage_mask(duplicate_starts, duplicate_starts + width, len(words.ids))


def repeats_previous_word(words: Words) -> np.ndarray:
    """Return a mask of words that equal the preceding word in the same text."""
    return (np.diff(words.ids, prepend=-1) == 0) & (
        np.diff(words.owners(), prepend=-1) == 0
    )


def base_statistics(lines: Lines) -> dict[str, np.ndarray]:
    words = lines.words_by_text()
    return {
        "n_words": words.counts(),
        "word_chars": count_characters(words),
        "n_symbols": count_in_words(words, SYMBOL_PATTERN),
        "n_dup_lines": lines.total(lines.repeats()),
        "n_repeat_words": words.total(in_repeated_window(words)),
    }
