from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.llm.made_up import COLLIDING_COLUMN_NAMES, EDGE_CASE_ROWS


@pytest.fixture
def corpus(frame) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory for (doc_id, text) DataFrames with extra columns to expose name collisions."""
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES} | {
        "lang": lit(None).cast("string")
    }
    return lambda rows: frame("doc_id long, text string", *rows).withColumns(
        extra_columns
    )


@pytest.fixture
def odd_docs(corpus) -> DataFrame:
    return corpus(EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(corpus) -> DataFrame:
    return corpus([])
