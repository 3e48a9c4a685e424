"""Weak supervision label model that combines labelling function votes without ground truth."""

from typing import NamedTuple

import numpy as np

# Prior accuracy of each labelling function, and the prior's strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.9
PRIOR_VOTES = 10

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))


class LabelModel(NamedTuple):
    """Accuracy of each labelling function when it votes. Votes are 1, -1, or 0 (abstain)."""

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes, or 0.5 if all abstain."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Estimate accuracies from the distinct vote patterns and their counts.

    Runs expectation-maximisation on the one-coin model of Dawid and Skene (1979). The class prior
    is uniform, so a labelling function for a rare defect is scored on its agreement with the
    functions it overlaps, not on the defect's rarity. Accuracies are floored at chance (0.5).
    """
    model = LabelModel(np.full(patterns.shape[1], PRIOR_ACCURACY))
    n_votes = counts @ (patterns != 0)
    for _ in range(_MAX_ITERATIONS):
        p_positive = model.posterior(patterns)
        n_correct = (counts * p_positive) @ (patterns > 0) + (
            counts * (1 - p_positive)
        ) @ (patterns < 0)
        accuracies = np.maximum(
            (n_correct + PRIOR_VOTES * PRIOR_ACCURACY) / (n_votes + PRIOR_VOTES), 0.5
        )
        converged = np.allclose(accuracies, model.accuracies, rtol=0, atol=_TOLERANCE)
        model = LabelModel(accuracies)
        if converged:
            break
    return model
