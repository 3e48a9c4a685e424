"""Helpers for preparing corpus columns and materializing intermediate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from hashmark.scratch import write_and_reload

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def drop_null_ids(docs_df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs_df.filter(col("doc_id").isNotNull())


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, dropping rows with a null id."""
    return drop_null_ids(docs_df).select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, to keep the plan stable."""
    return df.hint("merge")


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents against ``rejected_df`` on ``doc_id``, preserving column order."""
    ids_df = disable_broadcast(rejected_df.select(col("doc_id").alias("rejected_id")))
    return drop_null_ids(docs_df).join(
        ids_df, col("doc_id") == ids_df["rejected_id"], "left_anti"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, reload it and clean up its upstream shuffle files.

    This truncates the lineage, so losing an executor never recomputes earlier steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return write_and_reload(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
