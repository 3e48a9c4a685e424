import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_IDS, prose
from tests.llm.test_toxicity import make_labelled_docs
from tests.support.frames import collect_sorted_rows, collect_as_dict

STORY = "\n".join(prose(("story", n), 40) for n in range(3))
QUESTION = prose("question", 20)

PLANTED_DOCS = {
    200: STORY,
    201: STORY,
    202: f"{prose('own', 50)}\n{STORY}",
    203: STORY.replace("\n", " "),
    204: f"{prose('before', 30)} {QUESTION} {prose('after', 30)}",
}


@pytest.fixture
def folder(frame, tmp_path) -> str:
    labels = [
        (doc_id, toxic) for doc_id, _, toxic in make_labelled_docs(range(10, 190))
    ]
    frame("doc_id long, toxic int", *labels).write.parquet(f"{tmp_path}/labels.parquet")
    frame("item_id long, text string", (1, QUESTION)).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, corpus, odd_docs, folder):
    rows = [row[:2] for row in make_labelled_docs(range(10, 190))] + list(
        PLANTED_DOCS.items()
    )
    docs = (
        corpus(rows).union(odd_docs).withColumn("n_chars", length("text").cast("long"))
    )
    input_dtypes = docs.dtypes
    previous_ids = {*dict(rows), *EDGE_CASE_IDS}
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        remaining_ids = {doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")}
        removed_by_stage[name], previous_ids = (
            previous_ids ^ remaining_ids,
            remaining_ids,
        )
        assert name == "packing" or docs.dtypes == input_dtypes
    assert removed_by_stage == {
        "toxicity": set(range(12, 190, 6)),
        "line_dedup": {201},
        "jaccard_join": {203},
        "decontamination": {204},
        "packing": set(),
    }
    trimmed_df = spark.read.parquet(f"{folder}/decontamination").filter("doc_id = 202")
    assert collect_as_dict(trimmed_df, "text", "n_chars") == {
        prose("own", 50): len(prose("own", 50))
    }


def test_empty_corpus_produces_empty_output(spark, no_docs, folder):
    no_docs.write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
