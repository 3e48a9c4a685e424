"""A weakly supervised quality classifier trained on votes from heuristic labelling functions."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from hashmark.llm.batches import (
    assign_shards,
    make_text_udf,
    chunk_slices,
    estimate_num_shards,
)
from hashmark.llm.corpus import materialize, select_texts
from hashmark.llm.hashed_linear import (
    NUM_FEATURES,
    fit_weights,
    extract_hashed_features,
    stack_features,
)
from hashmark.llm.label_model import LabelModel, fit_label_model, sigmoid
from hashmark.llm.text_stats import (
    BASE_STATISTICS_SCHEMA,
    SENTENCE_END_PATTERN,
    base_statistics,
    count_in_words,
    split_lines,
    repeats_previous_word,
)
from hashmark.scratch import collect_small

MAX_TRAINING_DOCS = 40_000
TRAINING_SHARD_BYTES = 12 << 20

GOOD, JUNK = 1, -1

# Maps each labelling function to its vote and the SQL predicate on text statistics that triggers it.
LABELING_FUNCTIONS = {
    "fragment": (JUNK, "n_words < 4"),
    "symbols": (JUNK, "n_symbols > 0.05 * word_chars"),
    "shouting": (JUNK, "n_capital_words > 0.4 * n_words"),
    "odd_words": (JUNK, "n_plain_words < 0.6 * n_words"),
    "repeated_phrases": (JUNK, "n_repeat_words > 0.4 * n_words"),
    "stutter": (JUNK, "n_stutters > 0.2 * n_words"),
    "repeated_lines": (JUNK, "n_dup_lines > 0.4 * n_lines"),
    "run_on": (JUNK, "n_words > 100 * (n_sentences + 1)"),
    "prose": (GOOD, "n_plain_words - n_stutters > 0.85 * n_words AND n_sentences > 0"),
    "varied": (
        GOOD,
        "n_words >= 50 AND n_plain_words - n_repeat_words > 0.7 * n_words",
    ),
    "tidy": (
        GOOD,
        "n_sentences > n_lines AND n_symbols + n_capital_words + n_repeat_words = 0",
    ),
}

_WORD_PATTERNS = {
    "n_plain_words": r"""^[("'“‘«¿¡]?\pL[\p{Ll}\p{Lo}\p{M}'’-]*[)"'”’»]?[.,;:!?]?[)"'”’»]?$""",
    "n_capital_words": r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$",
    "n_sentences": SENTENCE_END_PATTERN,
}
_STATISTICS_SCHEMA = ", ".join(
    [
        BASE_STATISTICS_SCHEMA,
        *(f"{name} long" for name in ("n_lines", "n_stutters", *_WORD_PATTERNS)),
    ]
)


class QualityModel(NamedTuple):
    """Estimated accuracy per labelling function and classifier weight per hashed feature."""

    accuracies: dict[str, float]
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    *,
    labellers: Mapping[str, tuple[int, str]] = LABELING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Estimate each labelling function's accuracy and train a classifier on the combined votes.

    The labelling functions run on every document, and their accuracies are estimated from vote
    pattern counts. The classifier is fitted to the posterior labels of about ``max_training_docs``
    documents, sampled by id hash. Shards of the sample are fitted in parallel and their weights
    averaged (Mann et al., 2009). Documents on which every function abstains are not trained on.

    Null text is treated as empty, and duplicate rows are counted separately. Empty input yields the
    prior accuracies and a classifier that always scores 0.5.
    """
    texts = select_texts(docs)
    pattern_counts = collect_small(
        _with_votes(texts, labellers).groupBy("votes").count(), "patterns of votes"
    )
    pattern_counts.sort()
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts])
    label_model = fit_label_model(patterns, counts)

    hash_bucket = pmod(
        xxhash64("doc_id", lit("training")), lit(max(int(counts.sum()), 1))
    )
    sample = materialize(texts.filter(hash_bucket < max_training_docs))
    shards = assign_shards(
        _with_votes(sample, labellers),
        estimate_num_shards(sample, TRAINING_SHARD_BYTES),
    )

    def fit(shard: pa.Table) -> pa.Table:
        return _fit_shard(label_model, shard)

    summed = (
        shards.groupBy("shard")
        .applyInArrow(fit, "feature long, total double")
        .groupBy("feature")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.bincount(
        summed["feature"].to_numpy(), summed["total"].to_numpy(), NUM_FEATURES + 1
    )
    accuracies = dict(zip(labellers, label_model.accuracies.tolist()))
    return QualityModel(
        accuracies, (totals[:-1] / max(totals[-1], 1)).astype(np.float32)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``kept`` (``score >= threshold``) for each row.

    Requires no shuffle. Null text is treated as empty, and duplicate rows get the same score. Rows
    with a null id and extra columns are dropped.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = make_text_udf(partial(_score_texts, weights), "score double")
    scored = select_texts(docs).select(
        "doc_id", score_udf("text")["score"].alias("score")
    )
    return scored.withColumn("kept", col("score") >= threshold)


def _with_votes(
    texts: DataFrame, labellers: Mapping[str, tuple[int, str]]
) -> DataFrame:
    votes = ", ".join(
        f"if({condition}, {vote:d}, 0)" for vote, condition in labellers.values()
    )
    return (
        texts.withColumn(
            "statistics", make_text_udf(_compute_statistics, _STATISTICS_SCHEMA)("text")
        )
        .select("doc_id", "text", "statistics.*")
        .selectExpr("doc_id", "text", f"array({votes}) AS votes")
    )


def _compute_statistics(texts: pa.Array) -> dict:
    lines = split_lines(texts)
    words = lines.words_by_text()
    return {
        **base_statistics(lines),
        "n_lines": lines.total(lines.words.counts() > 0),
        "n_stutters": words.total(repeats_previous_word(words)),
        **{
            name: count_in_words(words, pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
    }


def _fit_shard(label_model: LabelModel, shard: pa.Table) -> pa.Table:
    """Fit a shard's weights, scale them by its example count and append the count as a feature."""
    votes = np.array(shard["votes"].to_pylist())
    has_votes = votes.any(axis=1)
    texts = shard["text"].filter(has_votes)
    weights = np.zeros(NUM_FEATURES)
    if len(texts):
        features = stack_features(
            [extract_hashed_features(texts[chunk]) for chunk in chunk_slices(texts)]
        )
        weights = fit_weights(features, label_model.posterior(votes[has_votes]))
    totals = np.append(weights, 1) * len(texts)
    return pa.table({"feature": np.flatnonzero(totals), "total": totals[totals != 0]})


def _score_texts(weights: Broadcast, texts: pa.Array) -> dict:
    return {
        "score": sigmoid(
            extract_hashed_features(texts).times(weights.value.astype(np.float64))
        )
    }
