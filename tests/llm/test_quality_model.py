import numpy as np
import pytest

from hashmark.llm.label_model import PRIOR_ACCURACY, fit_label_model
from hashmark.llm.quality_model import (
    JUNK,
    LABELING_FUNCTIONS,
    fit_quality_model,
    score_quality,
)
from tests.llm.made_up import EDGE_CASE_IDS, prose
from tests.support.frames import collect_sorted_rows, collect_as_dict

# Corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:6] for _ in range(15)),
]


def make_mixed_quality_docs(doc_ids: range) -> list[tuple]:
    """Generate (doc_id, text) rows, corrupting every fifth document."""
    texts = {doc_id: prose(doc_id, 30 + doc_id % 90) for doc_id in doc_ids}
    return [
        (n, text if n % 5 else TEXT_CORRUPTIONS[n % 3](text.split()))
        for n, text in texts.items()
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    # Unlike in a majority vote, the most accurate labeling function outweighs the two worst.
    assert model.posterior(np.array([1, 0, -1, -1])) > 0.5
    assert model.posterior(np.zeros(4)) == 0.5


def test_classifies_held_out_docs_despite_uninformative_labeling_function(corpus):
    labeling_functions = {**LABELING_FUNCTIONS, "useless": (JUNK, "word_chars % 2 = 0")}
    model = fit_quality_model(
        corpus(make_mixed_quality_docs(range(600))),
        labellers=labeling_functions,
        max_training_docs=300,
    )
    assert model.accuracies["useless"] < 0.6 < 0.9 < model.accuracies["symbols"]
    held_out_ids = range(1000, 1200)
    predictions = collect_as_dict(
        score_quality(corpus(make_mixed_quality_docs(held_out_ids)), model),
        "doc_id",
        "kept",
    )
    assert predictions == {doc_id: doc_id % 5 != 0 for doc_id in held_out_ids}


def test_edge_case_docs_score_between_zero_and_one(odd_docs):
    scores = collect_sorted_rows(
        score_quality(odd_docs, fit_quality_model(odd_docs)), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if 0 <= score <= 1] == EDGE_CASE_IDS
    assert dict(scores)[1] == dict(scores)[2] < 0.5 < dict(scores)[-5]


def test_empty_training_set_falls_back_to_priors(no_docs, corpus):
    model = fit_quality_model(no_docs)
    assert set(model.accuracies.values()) == {PRIOR_ACCURACY}
    assert collect_sorted_rows(score_quality(corpus([(1, "Some text.")]), model)) == [
        (1, 0.5, True)
    ]
    assert collect_sorted_rows(score_quality(no_docs, model)) == []
