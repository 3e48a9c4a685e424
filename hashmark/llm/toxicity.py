"""Detect toxic passages as word segments with high cumulative log-odds."""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from hashmark.llm.batches import map_chunks, make_text_udf
from hashmark.llm.corpus import drop_null_ids, materialize, select_texts, sanitize_text
from hashmark.llm.label_model import sigmoid
from hashmark.llm.segments import Segment, combined_surprisal, find_maximal_segments
from hashmark.llm.words import ALPHANUMERIC, Words, split_words

MAX_LABELS = 50_000
MAX_LEXICON_WORDS = 50_000
THRESHOLD = 0.7
# Report a passage if its E-value (expected count in clean text of the same length) is below this.
SIGNIFICANCE = 0.05

# A word enters the lexicon if it passes a likelihood-ratio test at the 0.1% level and is at least
# ten times more likely in toxic text.
_MIN_LIKELIHOOD_RATIO = 10.83
_MIN_LOG_ODDS = math.log(10)
# Dirichlet prior pseudocount in documents per word, split by each class's share of all words.
_PRIOR_DOCS = 1.0
_NUM_FOLDS = 4
_SHINGLE_WORDS = 5
_UNICODE_PUNCTUATION = "¡¿«»‘’“”„…–—"

_PREDICTION_SCHEMA = """
    score double, surprise double, n_words long,
    passages array<struct<start long, end long, log_odds double, expected double>>
"""


class Lexicon(NamedTuple):
    """Log-odds of the discriminative words, with a small negative default for all other words."""

    words: pa.Array
    log_odds: np.ndarray
    otherwise: float

    def segments(self, words: Words) -> list[list[Segment]]:
        """Return each text's maximal-scoring segments, iterating only over lexicon matches."""
        lexicon_ids = (
            pc.index_in(words.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        hits = np.flatnonzero(lexicon_ids >= 0)
        bounds = np.searchsorted(hits, words.bounds)
        segments_by_doc = [[] for _ in words.counts()]
        for row in np.flatnonzero(np.diff(bounds)):
            doc_hits = hits[bounds[row] : bounds[row + 1]]
            positions = doc_hits - words.bounds[row]
            scores = self.log_odds[lexicon_ids[doc_hits]]
            prefix_sums = np.cumsum(scores) + self.otherwise * (
                positions - np.arange(len(doc_hits))
            )
            steps = zip(
                positions.tolist(),
                (prefix_sums - scores).tolist(),
                prefix_sums.tolist(),
            )
            segments_by_doc[row] = find_maximal_segments(steps)
        return segments_by_doc


class ToxicityModel(NamedTuple):
    """A lexicon, the extreme-value constant K, and a logistic calibration from surprisal to score.

    A clean text of n words is expected to have K n exp(-s) segments scoring at least s. The decay
    rate is exactly one because the scores are log-odds against clean text.
    """

    lexicon: Lexicon
    rate: float
    intercept: float
    slope: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = MAX_LABELS,
    max_words: int = MAX_LEXICON_WORDS,
) -> ToxicityModel:
    """Fit word log-odds from ``(doc_id, toxic)`` labels and calibrate the segment scores.

    At most ``max_labels`` labelled documents are sampled by id hash, and the lexicon holds the
    ``max_words`` most significant words. Exact and near-duplicate texts are deduplicated, so that
    ordinary words in a heavily duplicated text do not count as toxic. Calibration uses out-of-fold
    scores: each document is scored with a lexicon fitted without it.

    Null labels and labels without a document are ignored; an id with several labels uses the
    highest. Without toxic examples, the lexicon is empty and every text gets the same score, at
    most 0.5.
    """
    examples = _build_training_examples(docs, labels, max_labels)
    *fold_lexicons, lexicon = _fit_fold_lexicons(examples, max_words)
    schema = "toxic int, n_words long, scores array<double>"
    oof_scores = materialize(
        map_chunks(examples, partial(_score_out_of_fold, fold_lexicons), schema)
    )

    clean_totals = oof_scores.filter("toxic = 0").agg(
        F.sum(size("scores")), F.sum("n_words")
    )
    n_segments, n_words = clean_totals.fillna(0).first()
    rate = (n_segments + 1) * math.exp(_MIN_LOG_ODDS) / (n_words + 1)
    partial_counts = oof_scores.mapInArrow(
        partial(_surprisal_histogram, rate), "level double, toxic int, n long"
    )
    histogram = partial_counts.groupBy("level", "toxic").sum("n").collect()
    return ToxicityModel(
        lexicon, rate, *_fit_platt_scaling(np.array(sorted(histogram)).reshape(-1, 3))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each text using only its words. Does not shuffle.

    Returns one row per input row: ``doc_id``; ``score``, the probability of being toxic;
    ``surprise``, the negative log probability of such segments in clean text of the same length;
    ``n_words``; and the significant ``passages``, each with zero-based, end-exclusive word offsets,
    its ``log_odds`` and the number of such passages ``expected`` by chance.

    Null or empty texts get zero surprisal and the lowest score. Duplicate rows get the same score.
    Rows with a null id and all other columns are dropped.
    """
    predictions = select_texts(docs).select(
        "doc_id", _prediction_column(model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents scoring below ``threshold``, with all columns. Does not shuffle."""
    return drop_null_ids(docs).filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    return make_text_udf(partial(_score_texts, model), _PREDICTION_SCHEMA)(
        sanitize_text()
    )


def _words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words."""
    words = split_words(texts, ALPHANUMERIC)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return Words(
        normalized.dictionary, normalized.indices.to_numpy()[words.ids], words.bounds
    )


def _compute_surprisal(rate: float, n_words: int, scores: list[float]) -> float:
    return combined_surprisal([score - math.log(rate * n_words) for score in scores])


def _score_texts(model: ToxicityModel, texts: pa.Array) -> dict:
    words = _words(texts)
    surprisals, passages = [], []
    for n_words, segments in zip(words.counts(), model.lexicon.segments(words)):
        surprisals.append(
            _compute_surprisal(model.rate, n_words, [seg.score for seg in segments])
        )
        candidates = (
            (*seg, model.rate * n_words * math.exp(-seg.score)) for seg in segments
        )
        passages.append(
            [passage for passage in candidates if passage[-1] < SIGNIFICANCE]
        )
    return {
        "score": sigmoid(model.intercept + model.slope * np.log1p(surprisals)),
        "surprise": surprisals,
        "n_words": words.counts(),
        "passages": passages,
    }


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by MinHash and label, and assign each a ``fold``."""
    sampled_labels = (
        drop_null_ids(labels)
        .filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(double(toxic) >= 0.5))").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_labels)
    )
    min_hash = make_text_udf(_min_shingle_hash, "hash long")("text")["hash"]
    # Both broadcasts have at most ``max_labels`` ids.
    labelled_docs = materialize(
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("least", min_hash)
    )
    canonical_ids = labelled_docs.groupBy("least", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return labelled_docs.join(
        broadcast(canonical_ids.select("doc_id")), "doc_id", "left_semi"
    ).select("text", "toxic", pmod(xxhash64("least"), lit(_NUM_FOLDS)).alias("fold"))


def _min_shingle_hash(texts: pa.Array) -> dict:
    hashes, bounds = _words(texts).shingles(_SHINGLE_WORDS)
    min_hashes = np.zeros(len(texts), np.uint64)
    has_shingles = np.diff(bounds) > 0
    min_hashes[has_shingles] = np.minimum.reduceat(hashes, bounds[:-1][has_shingles])
    return {"hash": min_hashes.view(np.int64)}


def _count_words(examples: pa.RecordBatch) -> dict:
    """Compute document frequency and total term frequency per word, fold and label."""
    words = _words(examples["text"])
    n_groups = 2 * _NUM_FOLDS
    group_ids = 2 * examples["fold"].to_numpy() + examples["toxic"].to_numpy()
    word_doc_pairs, pair_counts = np.unique(
        words.ids.astype(np.int64) * len(examples) + words.owners(), return_counts=True
    )
    keys = (
        word_doc_pairs // len(examples) * n_groups
        + group_ids[word_doc_pairs % len(examples)]
    )
    doc_freqs = np.bincount(keys)
    term_freqs = np.bincount(keys, pair_counts).astype(np.int64)
    observed_keys = np.flatnonzero(doc_freqs)
    return {
        "word": words.vocabulary.take(observed_keys // n_groups),
        "fold": observed_keys % n_groups // 2,
        "toxic": observed_keys % 2,
        "docs": doc_freqs[observed_keys],
        "uses": term_freqs[observed_keys],
    }


def _fit_fold_lexicons(examples: DataFrame, max_words: int) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one fitted on all examples."""
    counts = map_chunks(
        examples,
        _count_words,
        "word string, fold long, toxic long, docs long, uses long",
    )
    agg_sql = {
        f"{label}_{measure}_{fold}": f"sum(if(toxic = {toxic} AND fold != {fold}, {measure}, 0))"
        for label, toxic in (("toxic", 1), ("clean", 0))
        for measure in ("docs", "uses")
        for fold in range(_NUM_FOLDS + 1)
    }
    agg_exprs = [expr(sql).alias(name) for name, sql in agg_sql.items()]
    word_stats = materialize(counts.groupBy("word").agg(*agg_exprs))
    totals = (
        word_stats.agg(*(F.sum(name).alias(name) for name in agg_sql)).fillna(0).first()
    )
    return [
        _fit_lexicon(word_stats, totals.asDict(), fold, max_words)
        for fold in range(_NUM_FOLDS + 1)
    ]


def _fit_lexicon(
    word_stats: DataFrame, totals: dict[str, int], fold: int, max_words: int
) -> Lexicon:
    """Estimate log-odds with an informative Dirichlet prior (Monroe, Colaresi and Quinn, 2008).

    Uses document frequency, so repetition within a single text cannot make a word significant.
    """
    count_cols = ["toxic_docs", "clean_docs", "toxic_uses", "clean_uses"]
    fold_totals = {name: totals[f"{name}_{fold}"] + 1 for name in count_cols}
    toxic_share = fold_totals["toxic_docs"] / (
        fold_totals["toxic_docs"] + fold_totals["clean_docs"]
    )
    n_toxic = col("toxic_docs")
    n_clean = col("clean_docs")
    log_odds = log(
        (n_toxic / toxic_share + _PRIOR_DOCS)
        / (n_clean / (1 - toxic_share) + _PRIOR_DOCS)
    )
    g_statistic = 2 * sum(
        when(
            observed > 0, observed * log(observed / (share * (n_toxic + n_clean)))
        ).otherwise(0)
        for observed, share in ((n_toxic, toxic_share), (n_clean, 1 - toxic_share))
    )
    top_words = (
        word_stats.select(
            "word", *(col(f"{name}_{fold}").alias(name) for name in count_cols)
        )
        .filter((log_odds >= _MIN_LOG_ODDS) & (g_statistic >= _MIN_LIKELIHOOD_RATIO))
        .orderBy(g_statistic.desc(), "word")
        .limit(max_words)
        .withColumn("log_odds", log_odds)
        .toArrow()
    )
    toxic_oov_rate, clean_oov_rate = (
        1 - np.sum(top_words[name]) / fold_totals[name] for name in count_cols[2:]
    )
    oov_log_odds = min(math.log(toxic_oov_rate / clean_oov_rate), 0.0)
    return Lexicon(
        top_words["word"].combine_chunks(),
        top_words["log_odds"].to_numpy(),
        oov_log_odds,
    )


def _score_out_of_fold(lexicons: list[Lexicon], examples: pa.RecordBatch) -> dict:
    columns = {"toxic": [], "n_words": [], "scores": []}
    for fold, lexicon in enumerate(lexicons):
        held_out = examples.filter(pc.equal(examples["fold"], fold))
        words = _words(held_out["text"])
        columns["toxic"] += held_out["toxic"].to_pylist()
        columns["n_words"] += words.counts().tolist()
        columns["scores"] += [
            [seg.score for seg in segments] for segments in lexicon.segments(words)
        ]
    return columns


def _surprisal_histogram(
    rate: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count examples by label and rounded ``log1p`` of the surprisal."""
    histogram = Counter(
        (
            round(
                math.log1p(_compute_surprisal(rate, row["n_words"], row["scores"])), 2
            ),
            row["toxic"],
        )
        for batch in batches
        for row in batch.to_pylist()
    )
    schema = pa.schema({"level": pa.float64(), "toxic": pa.int32(), "n": pa.int64()})
    rows = [dict(zip(schema.names, (*key, n))) for key, n in histogram.items()]
    yield pa.RecordBatch.from_pylist(rows, schema)


def _fit_platt_scaling(histogram: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (1999) to ``(level, label, count)`` rows using Newton's method.

    Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    """
    levels, labels, counts = histogram.T
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    design = np.column_stack([np.ones_like(levels), levels])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        hessian = (
            design.T @ (design * (counts * probs * (1 - probs))[:, None])
            + np.eye(2) / 10
        )
        coefs += np.linalg.solve(hessian, design.T @ (counts * (targets - probs))).clip(
            -1, 1
        )
    return float(coefs[0]), max(float(coefs[1]), 0.0)
