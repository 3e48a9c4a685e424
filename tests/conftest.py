import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from hashmark import Landing, Store
from hashmark.operators import ordering
from tests.support.frames import create_dataframe, settings, get_or_create_session
from tests.support.landed import land


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return get_or_create_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_dataframe(spark, schema, rows)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    """Create a landing directory in which every table exists and is empty."""
    return Landing(spark, land(tmp_path / "landing"))


@pytest.fixture
def many_slices(spark, monkeypatch) -> Iterator[None]:
    """Force small test groups through the code path for groups too large for a single task."""
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 2)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
