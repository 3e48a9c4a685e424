"""Queries that run each corpus operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from hashmark.llm.decontamination import find_contamination
from hashmark.llm.jaccard import find_similar_groups
from hashmark.llm.line_dedup import deduplicate_lines
from hashmark.llm.line_rules import clean_lines
from hashmark.llm.packing import pack_documents
from hashmark.llm.page_diff import extract_main_text
from hashmark.llm.quality_model import fit_quality_model, score_quality
from hashmark.llm.substrings import remove_repeated_passages
from hashmark.llm.tokenizing import resolve_tokenizer_path
from hashmark.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and add a checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=EOS_TOKEN_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        *pieces.columns[3:],
    )


def held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, excluding the held-out labels."""
    return fit_toxicity(docs, labels.filter(~held_out()))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(read_table(spark, folder, "documents")).drop("token_ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's removals for repeated 35-word windows and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    single_spaced = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(single_spaced, 256).alias("kept_sha256"),
        "removed",
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after line-level cleaning."""
    cleaned = clean_lines(read_table(spark, folder, "documents"))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    leading_cols += ["base_failed", "kept"]
    return cleaned.select(*leading_cols, *cleaned.drop("text", *leading_cols).columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that match benchmark items and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
        "leaks",
    )


def toxic_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and supporting passages."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "passages",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text with boilerplate removed."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_lines",
        "n_shared_lines",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to its group of duplicates and near-duplicates."""
    return find_similar_groups(read_table(spark, folder, "documents"))


def copied_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    return deduplicate_lines(read_table(spark, folder, "documents"))


def weak_label_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a weakly supervised model."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs, fit_quality_model(docs))
