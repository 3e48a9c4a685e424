"""Vectorized word tokenization and shingle hashing for batches of texts, using flat arrays."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Odd multipliers with well-distributed bits: the golden ratio and the two SplitMix64 constants.
HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _make_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables that normalize each byte and map every separator to a space.
CASE_SENSITIVE = _make_translation_table(string.whitespace.encode())
LOWER_CASED = CASE_SENSITIVE.lower()
ALPHANUMERIC = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
).lower()


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch. Text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1, dtype=np.int32), self.counts())

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return segment_sums(values, self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts() - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and each text's offsets into them.

        A non-empty text with fewer than ``width`` words yields a single shingle.
        """
        widths = np.minimum(self.counts(), width)
        shingle_counts = np.where(widths > 0, self.counts() - widths + 1, 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        ends = starts + np.repeat(widths, shingle_counts)
        return rolling_hashes(self.hashes(), starts, ends), offsets(shingle_counts)


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes = CASE_SENSITIVE
) -> Words:
    """Tokenize non-null texts into maximal runs of non-separator bytes."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join(raw_texts).translate(translation_table)
    starts, ends = find_word_boundaries(joined)
    buffers = map(pa.py_buffer, (offsets(ends - starts), joined.translate(None, b" ")))
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets([len(text) + 1 for text in raw_texts]))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def find_word_boundaries(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of the space-separated words."""
    is_word_byte = np.frombuffer(text, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    base: int = HASH_MULTIPLIERS[0],
) -> np.ndarray:
    """Compute the Rabin-Karp polynomial hash (mod 2**64) of each non-empty ``values[start:end]``.

    An odd base has a modular inverse, so each hash comes from a difference of two prefix sums and
    takes constant time regardless of window width.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * _powers(pow(base, -1, 1 << 64), len(values)), out=prefix_sums[1:]
    )
    return mix_bits(
        (prefix_sums[ends] - prefix_sums[starts]) * _powers(base, len(values))[ends - 1]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash finalizer so that every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for multiplier in HASH_MULTIPLIERS[1:]:
        values ^= values >> np.uint64(31)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each ``values[bounds[i]:bounds[i + 1]]``. Empty segments sum to zero."""
    return np.diff(offsets(values)[bounds])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the indices covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
