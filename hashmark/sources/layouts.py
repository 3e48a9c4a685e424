"""Read directories whose file formats and schemas have changed over time."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.errors import MissingDataError, SchemaError
from hashmark.files import FileSystem, escape_glob
from hashmark.functions.sql import quote
from hashmark.operators.shaping import conform_types, union_all

# An unquoted empty field is null regardless of nullValue. Setting a non-empty nullValue
# preserves a quoted empty field as an empty string.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0"}

# Layout detection is I/O-bound.
MAX_CONCURRENT_FILES = 32

_PARQUET_MAGIC = b"PAR1"


class FileLayout(NamedTuple):
    """A file's format and either its Parquet column names and types or its CSV header."""

    file_format: str
    columns: tuple[tuple[str, str], ...] = ()
    header: str = ""


def read_mixed_layouts(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    normalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a file or directory of Parquet and CSV files with mixed schemas into one DataFrame.

    Files are grouped by Parquet schema or CSV header, regardless of file name. For each group,
    the declared columns that are present are cast to their declared types and passed to
    ``normalize``. A single read schema would fill missing columns with nulls; reading by group
    lets ``normalize`` fall back to another column, supply a default or raise an error.
    """
    dfs = []
    files_by_layout = group_by_layout(spark, path)
    if not files_by_layout:
        raise MissingDataError(f"No files have landed in {path}")
    for (file_format, *_), files in files_by_layout.items():
        options = CSV_OPTIONS if file_format == "csv" else {}
        reader = spark.read.format(file_format).options(**options)
        if len(files_by_layout) == 1:
            df = reader.load(path)
        else:
            df = reader.load([escape_glob(file) for file in files], basePath=path)
        present_cols = [name for name in df.columns if name in column_types]
        if file_format == "csv":
            df = df.select(
                *[
                    col(quote(name)).try_cast(column_types[name])
                    for name in present_cols
                ]
            )
        try:
            dfs.append(normalize(conform_types(df.select(*present_cols), column_types)))
        except SchemaError as error:
            raise SchemaError(f"{files[0]}: {error}") from None
    return union_all(dfs)


def group_by_layout(spark: SparkSession, path: str) -> dict[FileLayout, list[str]]:
    """Group files by format and schema, reading only each file's footer or header line."""
    files = sorted(
        map(unquote, spark.read.format("binaryFile").load(path).inputFiles())
    )
    fs, files_by_layout = FileSystem(spark, path), {}
    with ThreadPoolExecutor(MAX_CONCURRENT_FILES) as pool:
        for file, layout in zip(
            files, pool.map(lambda file: _detect_layout(fs, file), files)
        ):
            if layout:
                files_by_layout.setdefault(layout, []).append(file)
    return files_by_layout


def _detect_layout(fs: FileSystem, file: str) -> FileLayout | None:
    """Detect a file's format and schema. Return None if the file is empty."""
    trailer = fs.last_bytes(file, 8)
    if trailer.endswith(_PARQUET_MAGIC):
        footer = fs.last_bytes(file, int.from_bytes(trailer[:4], "little") + 8)
        schema = pq.read_schema(pa.BufferReader(_PARQUET_MAGIC + footer))
        return FileLayout(
            "parquet", tuple(sorted((field.name, str(field.type)) for field in schema))
        )
    header = fs.first_line(file)
    return FileLayout("csv", header=header) if header else None
