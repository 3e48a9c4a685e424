"""Logistic regression on hashed word features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.label_model import sigmoid
from hashmark.llm.text_stats import in_repeated_window, repeats_previous_word
from hashmark.llm.words import Words, offsets, mix_bits, split_words

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_NUM_FEATURE_TYPES = 4
_L2_PENALTY = 1e-4
_NUM_ITERATIONS = 150


class SparseFeatures(NamedTuple):
    """A CSR matrix with one row per text. Row ``i`` spans entries ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * weights[self.columns], self.bounds[:-1])

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        entry_weights = np.repeat(row_weights, np.diff(self.bounds))
        return np.bincount(self.columns, self.values * entry_weights, NUM_FEATURES)


def stack_features(matrices: list[SparseFeatures]) -> SparseFeatures:
    columns, values, bounds = zip(*matrices)
    lengths = np.concatenate([np.diff(row_bounds) for row_bounds in bounds])
    return SparseFeatures(
        np.concatenate(columns), np.concatenate(values), offsets(lengths)
    )


def extract_hashed_features(texts: pa.Array) -> SparseFeatures:
    """Extract hashed unigram, word shape, repetition and log-scale text length features.

    Word-level values are the square root of their relative frequency, so each feature type has
    unit L2 norm regardless of text length.
    """
    words = split_words(texts)
    word_counts = words.counts()
    word_rows = words.owners()
    repetition = 2 * in_repeated_window(words) + repeats_previous_word(words)
    word_features = [words.hashes(), _word_shapes(words).hashes(), repetition]

    keys = [
        _feature_keys(type_id, word_rows, values)
        for type_id, values in enumerate(word_features)
    ]
    keys, key_counts = np.unique(np.concatenate(keys), return_counts=True)
    values = np.sqrt(key_counts / word_counts[keys >> FEATURE_BITS]).astype(np.float32)

    rows = np.arange(len(word_counts))
    starts = np.searchsorted(keys, rows << FEATURE_BITS)
    keys = np.insert(
        keys, starts, _feature_keys(len(word_features), rows, np.frexp(word_counts)[1])
    )
    columns = (keys % NUM_FEATURES).astype(np.int32)
    return SparseFeatures(
        columns, np.insert(values, starts, 1), np.append(starts + rows, len(keys))
    )


def _feature_keys(type_id: int, rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    columns = mix_bits(
        values.astype(np.uint64) + np.uint64((type_id + 1) << 32)
    ) % np.uint64(NUM_FEATURES)
    return rows.astype(np.int64) << FEATURE_BITS | columns.astype(np.int64)


def _word_shapes(words: Words) -> Words:
    """Collapse runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``0``."""
    shapes = words.vocabulary
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\pN+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    encoded = shapes.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy()[words.ids], words.bounds
    )


def fit_weights(features: SparseFeatures, targets: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized cross-entropy on soft targets with Nesterov accelerated gradient."""
    # The curvature of the loss is bounded by a quarter of a row's squared L2 norm.
    step_size = 4 / _NUM_FEATURE_TYPES
    weights = lookahead = np.zeros(NUM_FEATURES)
    for iteration in range(_NUM_ITERATIONS):
        errors = (sigmoid(features.times(lookahead)) - targets) / len(targets)
        updated = lookahead - step_size * (
            features.transposed_times(errors) + _L2_PENALTY * lookahead
        )
        weights, lookahead = updated, updated + (updated - weights) * iteration / (
            iteration + 3
        )
    return weights
