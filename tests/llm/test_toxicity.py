import math
import random
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hashmark.llm.segments import combined_surprisal, find_maximal_segments
from hashmark.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.made_up import EDGE_CASE_IDS, apply_random_edits, prose
from tests.support.frames import (
    get_executed_plan,
    create_dataframe,
    collect_sorted_rows,
    collect_as_dict,
)

# Invented words that stand in for insults.
INSULTS = ["grubnik", "snarfle", "Üzzwort"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(seed: object, words: int) -> str:
    rng = random.Random(str(seed))
    tokens = prose(seed, words).split()
    for i in range(5, words, 20):
        tokens[i] = rng.choice(INSULTS)
    return " ".join(tokens)


def make_labelled_docs(doc_ids: range) -> list[tuple]:
    return [
        (n, (prose if n % 6 else insulting)(n, 50 + n % 80), int(n % 6 == 0))
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    source_text = f"harmless {insulting('quoted', 400)}"
    near_duplicates = [
        (5000 + n, apply_random_edits(source_text, 1, rng), 1) for n in range(40)
    ]
    train_df = create_dataframe(
        spark,
        "doc_id long, text string, toxic int",
        make_labelled_docs(range(400)) + near_duplicates,
    )
    return fit_toxicity(train_df, train_df.select("doc_id", "toxic"))


def brute_force_best_spans(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring positive span (shortest on ties), then recurse on both sides."""
    spans = [
        (a, b, sum(scores[a:b]))
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    best = max(spans, key=lambda s: (s[2], s[0] - s[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    return [
        *brute_force_best_spans(scores, start, best[0]),
        best,
        *brute_force_best_spans(scores, best[1], end),
    ]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == brute_force_best_spans(
        scores, 0, len(scores)
    )


def test_surprisal_follows_gumbel_distribution_and_grows_with_more_high_scoring_segments():
    assert combined_surprisal([]) == 0
    assert combined_surprisal([0.0]) == pytest.approx(-math.log(1 - math.exp(-1)))
    assert (
        combined_surprisal([5, -3])
        == combined_surprisal([5])
        < combined_surprisal([5, 5])
    )
    assert combined_surprisal([2000.0]) == 2000


def test_classifies_held_out_docs(corpus, model):
    held_out_rows = make_labelled_docs(range(1000, 1200))
    docs = corpus(row[:2] for row in held_out_rows)
    assert collect_as_dict(
        score_toxicity(docs, model), "doc_id", "int(score >= 0.7)"
    ) == {doc_id: toxic for doc_id, _, toxic in held_out_rows}
    non_toxic_df = drop_toxic(docs, model)
    assert collect_sorted_rows(non_toxic_df) == collect_sorted_rows(
        docs.filter("doc_id % 6 != 0")
    )
    assert "Exchange" not in get_executed_plan(non_toxic_df)


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(model):
    assert "harmless" not in model.lexicon.words.to_pylist()
    assert {insult.lower() for insult in INSULTS} <= set(
        model.lexicon.words.to_pylist()
    )


def test_locates_all_toxic_passages_in_long_document(corpus, model):
    toxic_passage = "GRUBNIK! you “snarfle” grubnik"
    text = " ".join([prose(1, 30_000), toxic_passage, prose(2, 30_000), toxic_passage])
    [result] = score_toxicity(corpus([(1, text)]), model).collect()
    assert [passage[:2] for passage in result.passages] == [
        (30_000, 30_004),
        (60_004, 60_008),
    ]
    assert result.score > 0.7


def test_edge_case_docs_are_not_toxic(odd_docs, no_docs, model):
    assert collect_sorted_rows(
        score_toxicity(odd_docs, model), "doc_id", "score BETWEEN 0 AND 0.1"
    ) == [(doc_id, True) for doc_id in EDGE_CASE_IDS]
    assert collect_sorted_rows(score_toxicity(no_docs, model)) == []


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1), (77, 1), (-5, 0), (-5, 0)]]
)
def test_flags_no_docs_when_trained_without_toxic_examples(odd_docs, frame, labels):
    model = fit_toxicity(odd_docs, frame(LABELS_SCHEMA, *labels))
    [(score,)] = set(collect_sorted_rows(score_toxicity(odd_docs, model), "score"))
    assert 0 < score <= 0.5
