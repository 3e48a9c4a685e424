"""Helpers for managing Spark sessions and creating and collecting test DataFrames."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hashmark import build_session

# Tests run many short queries, so the C1 JIT compiler and a small young generation are enough.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


def get_or_create_session(checkpoint_dir: Path) -> SparkSession:
    """Return the active session, or create a local one that checkpoints to ``checkpoint_dir``."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    spark = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls last, selecting only ``columns`` if given."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = df.selectExpr(key, value).collect()
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
