"""Test the predefined queries on the sample tables."""

import html
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from hashmark.llm import queries
from hashmark.llm.tokenizing import resolve_tokenizer_path
from tests.support.frames import collect_sorted_rows, collect_as_dict

SQL_FILES = sorted(Path(queries.__file__).parent.glob("*.sql"))


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def compute_recall(predictions: dict, labels: list[tuple], target: int) -> float:
    """Return recall for the target class, ignoring documents without a prediction."""
    return np.mean(
        [
            predictions[n] == target
            for n, label in labels
            if label == target and n in predictions
        ]
    )


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, folder, tables, statement):
    expected = tables.sql(statement.read_text())
    result = getattr(queries, statement.stem)(spark, folder)
    assert result.columns[: len(expected.columns)] == expected.columns
    assert collect_sorted_rows(result, *expected.columns) == sorted(expected.fetchall())


def test_packed_chunk_checksums_match_token_ids(spark, folder, tables):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
    tokens_by_doc = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in tables.sql("SELECT doc_id, text FROM documents").fetchall()
    }
    chunks = queries.packed_sequences(spark, folder).collect()
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert chunk.doc_tokens == len(token_ids)
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : chunk.start + chunk.length]
        )
    capacity = sum({chunk.sequence_id: chunk.tier for chunk in chunks}.values())
    assert (
        sum(chunk.length for chunk in chunks)
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * capacity
    )


def test_main_texts_extracts_article_content(spark, folder, tables):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = tables.sql("SELECT page_id, html FROM pages").fetchall()
    texts = collect_as_dict(queries.main_texts(spark, folder), "page_id", "text")
    assert texts == {page_id: extract_article_text(page) for page_id, page in pages}


def test_line_dedup_preserves_distinct_lines_and_removes_duplicate_docs(
    spark, folder, tables
):
    before = [text for (text,) in tables.sql("SELECT text FROM documents").fetchall()]
    after = [
        text
        for (text,) in collect_sorted_rows(queries.copied_lines(spark, folder), "text")
        if text
    ]
    assert set("\n".join(after).split("\n")) == set("\n".join(before).split("\n"))
    assert len(set(after)) == len(after) < len(before)


def test_toxicity_on_held_out_labels(spark, data_dir):
    folder = data_dir / "sf0.1"
    labels = duckdb.sql(
        f"SELECT doc_id, toxic FROM '{folder}/labels.parquet'"
    ).fetchall()
    held_out_df = queries.toxic_passages(spark, str(folder)).filter("held_out")
    predictions = collect_as_dict(held_out_df, "doc_id", "predicted")
    assert all(zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions)
    assert compute_recall(predictions, labels, 1) > 0.9
    assert compute_recall(predictions, labels, 0) > 0.99


@pytest.mark.parametrize("query", [queries.line_quality, queries.weak_label_quality])
def test_quality_predictions_agree_with_held_out_labels(spark, folder, tables, query):
    labels = tables.sql("SELECT doc_id, quality FROM labels").fetchall()
    predictions = collect_as_dict(query(spark, folder), "doc_id", "kept")
    assert compute_recall(predictions, labels, 1) > 0.95
    assert compute_recall(predictions, labels, 0) > 0.9
