"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathStats(NamedTuple):
    """A path's file count, total size in bytes and modification time (0 for directories)."""

    files: int
    size: int
    modified: int


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        statuses = self._system.listStatus(self._path(path))
        return sorted(status.getPath().getName() for status in statuses)

    def extent(self, path: str) -> PathStats:
        jpath = self._path(path)
        summary = self._system.getContentSummary(jpath)
        status = self._system.getFileStatus(jpath)
        modified = status.getModificationTime() if status.isFile() else 0
        return PathStats(summary.getFileCount(), summary.getLength(), modified)

    def read_text(self, path: str) -> str | None:
        """Read a small file as text, or return None if it does not exist."""
        if not self.exists(path):
            return None
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def last_bytes(self, path: str, count: int) -> bytes:
        """Read up to ``count`` bytes from the end of a file."""
        jpath = self._path(path)
        with closing(self._system.open(jpath)) as stream:
            stream.seek(max(self._system.getFileStatus(jpath).getLen() - count, 0))
            return bytes(stream.readAllBytes())

    def first_line(self, path: str) -> str | None:
        """Read the first non-empty line of a text file, decompressing it if needed."""
        jpath, io = self._path(path), self._jvm.java.io
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(jpath)
        stream = self._system.open(jpath)
        text = io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        with closing(io.BufferedReader(text)) as reader:
            return next(filter(None, iter(reader.readLine, None)), None)

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path), True)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Move a file to ``target``, which must not exist, creating parent directories."""
        target_path = self._path(target)
        if not self._system.exists(target_path.getParent()):
            self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a working directory. The caller must have created it in this run."""
        self._system.delete(self._path(path), True)
