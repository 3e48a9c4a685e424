"""Rule-based line filtering that rejects documents when too little text remains."""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hashmark.llm.batches import make_text_udf
from hashmark.llm.corpus import select_texts
from hashmark.llm.text_stats import (
    BASE_STATISTICS_SCHEMA,
    SENTENCE_END_PATTERN,
    SYMBOL_PATTERN,
    Lines,
    base_statistics,
    count_characters,
    count_in_words,
    split_lines,
)
from hashmark.llm.words import offsets

# A rule returns a boolean mask of the lines that fail it.
LineRule = Callable[[Lines], np.ndarray]

# Navigation link labels that appear on a line of their own.
NAVIGATION_LABELS = (
    "about us|back|back to top|contact us|home|log ?in|log ?out|menu|next|next page|previous"
    "|previous page|read more|register|search|share|sign in|sign up|skip to (main )?content"
)
# Phrases found in legal footers, consent banners and page chrome.
BOILERPLATE_PHRASES = (
    "all rights reserved|cookie policy|enable javascript|follow us on|javascript is disabled"
    "|lorem ipsum|powered by|privacy policy|subscribe to our|terms of (service|use)|uses? cookies"
)

MAX_NOISE_PERCENT = 10
MAX_MENU_ITEM_WORDS = 4
MAX_BOILERPLATE_WORDS = 25


def fails_punctuation(lines: Lines) -> np.ndarray:
    """Flag lines with no sentence terminator, or with over 10% symbols and repeated punctuation."""
    noise = count_in_words(lines.words, SYMBOL_PATTERN) + 2 * count_in_words(
        lines.words, "[!?]{2}"
    )
    is_noisy = (noise > 2) & (
        100 * noise > MAX_NOISE_PERCENT * count_characters(lines.words)
    )
    return is_noisy | (count_in_words(lines.words, SENTENCE_END_PATTERN) == 0)


def is_navigation(lines: Lines) -> np.ndarray:
    """Flag lines that are a navigation label or a menu of three or more short, delimited items."""
    separators = count_in_words(lines.words, "^[|>»›·•/]$")
    item_words = lines.words.counts() - separators
    is_menu = (separators >= 2) & (item_words <= MAX_MENU_ITEM_WORDS * (separators + 1))
    return is_menu | lines.matching(rf"(?i)^[^\pL\pN]*({NAVIGATION_LABELS})[^\pL\pN]*$")


def is_boilerplate(lines: Lines) -> np.ndarray:
    """Flag short lines with a boilerplate phrase, and duplicates of earlier lines in the text."""
    is_short = lines.words.counts() <= MAX_BOILERPLATE_WORDS
    return lines.repeats() | is_short & lines.matching(
        rf"(?i)\b({BOILERPLATE_PHRASES})\b"
    )


LINE_RULES = {
    "navigation": is_navigation,
    "boilerplate": is_boilerplate,
    "punctuation": fails_punctuation,
}


def clean_lines(
    docs: DataFrame,
    *,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss_percent: int = 30,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Remove lines that fail a rule, then flag documents by how much was removed. No shuffle.

    Returns one row per input row: ``doc_id`` and the remaining ``text``; the input statistics
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (words in repeated 5-grams); ``n_<rule>_lines``, which counts each line under
    the first rule it fails; ``lost_chars``; and two flags. ``base_failed`` marks documents with fewer
    than ``min_words`` words or more than ``max_repeat_percent`` repeated words. ``kept`` marks the
    rest, unless more than ``max_loss_percent`` of their word characters were removed.

    Blank lines never fail a rule. A null or empty text has all-zero counts and is not kept. Values
    exactly at a threshold pass. Duplicate rows get the same result. Rows with a null id and all
    other columns are dropped.
    """
    count_fields = "".join(f"`n_{name}_lines` long, " for name in rules)
    clean_udf = make_text_udf(
        partial(_clean_texts, dict(rules)),
        f"text string, {BASE_STATISTICS_SCHEMA}, {count_fields}lost_chars long",
    )
    failed_expr = f"n_words < {min_words:d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    return (
        select_texts(docs)
        .select("doc_id", clean_udf("text").alias("cleaned"))
        .select("doc_id", "cleaned.*")
        .selectExpr(
            "*",
            f"{failed_expr} AS base_failed",
            f"NOT base_failed AND 100 * lost_chars <= {max_loss_percent:d} * word_chars AS kept",
        )
    )


def _clean_texts(rules: dict[str, LineRule], texts: pa.Array) -> dict:
    lines = split_lines(texts)
    has_words = lines.words.counts() > 0
    removed, counts = np.zeros_like(has_words), {}
    for name, rule in rules.items():
        failing = rule(lines) & has_words & ~removed
        counts[f"n_{name}_lines"] = lines.total(failing)
        removed |= failing
    remaining = pa.ListArray.from_arrays(
        offsets(lines.total(~removed)), lines.texts.filter(~removed)
    )
    return {
        "text": pc.binary_join(remaining, pa.scalar("\n", texts.type)),
        **base_statistics(lines),
        **counts,
        "lost_chars": lines.total(count_characters(lines.words) * removed),
    }
