"""Helpers for persisting intermediate data to shared storage so it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Row, SparkSession

from hashmark.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder that is removed on exit. On a
    cluster no local folder would be visible to all executors, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and urlsplit(configured_dir).path.rstrip("/") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir or _get_local_dir(spark))
    return sc.getCheckpointDir()


def _get_local_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="hashmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint to avoid recomputing it on repeated reads."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def write_and_reload(df: DataFrame, path: str | None = None) -> DataFrame:
    """Truncate lineage by writing ``df`` to Parquet and reading it back.

    Iterative jobs use this instead of ``materialize``: a checkpoint inherits its plan's size
    estimate, and repeated self-joins multiply that estimate until planning becomes the bottleneck.
    """
    path = path or new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IterationState:
    """Persisted state of an iterative job. Each iteration deletes the previous one's files."""

    def __init__(self, df: DataFrame):
        self._path = new_scratch_path(df.sparkSession, "step")
        self._files = FileSystem(df.sparkSession, self._path)
        self.rows = write_and_reload(df, self._path)

    def advance(self, df: DataFrame) -> None:
        previous_path, self._path = self._path, new_scratch_path(
            df.sparkSession, "step"
        )
        self.rows = write_and_reload(df, self._path)
        self._files.remove(previous_path)


def collect_small(df: DataFrame, description: str, limit: int = 100_000) -> list[Row]:
    """Collect a small DataFrame, e.g. settings or partition names. Raise if over ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows
