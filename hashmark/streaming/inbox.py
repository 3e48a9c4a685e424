"""Streaming sources for landing tables."""

import math
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.sources.landing import SCHEMAS, Landing
from hashmark.sources.stats import validate_feed_schema
from hashmark.sources.store import Store, Table
from hashmark.sources.tables import QUARANTINE

# Every batch adds small files to its output tables, so they are compacted at this interval.
BATCHES_PER_COMPACTION = 32

# A replay uses at least REPLAY_BATCHES batches, or more to keep each under REPLAY_BATCH_BYTES.
REPLAY_BATCHES = 3
REPLAY_BATCH_BYTES = 256 * 1024**3
REPLAY_FILE_BYTES = 32 * 1024 * 1024


class LandingStreamSource:
    """Streams existing and newly arriving files from the tables in a landing directory.

    By default a query processes the available files and stops. With ``every="1 minute"`` it keeps
    running and polls for new files at that interval.
    """

    def __init__(
        self,
        landing: Landing,
        every: str | None = None,
        files_per_batch: int | None = None,
    ):
        self.landing = landing
        self._trigger = {"processingTime": every} if every else {"availableNow": True}
        self._files_per_batch = files_per_batch

    def stream(self, table: str) -> DataFrame:
        """Read a landing table as a stream using its declared schema.

        Raises ``SchemaError`` if existing weekly stat files do not match the live feed's schema.
        """
        if table == "weekly_stats":
            validate_feed_schema(self.landing.spark, self.landing.path(table))
        return self._open(table)

    def _open(self, table: str) -> DataFrame:
        return _read_stream(self.landing, table, self._files_per_batch)

    def start(
        self,
        stream: DataFrame,
        store: Store,
        tables: Sequence[Table],
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that updates ``tables`` by passing each batch and ID to ``process_batch``.

        The checkpoint is kept in the store under the first table's name.
        """

        def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
            for table in tables:
                store.recover(table)
            process_batch(batch_df, batch_id)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in (*tables, get_quarantine_table(tables[0])):
                    store.compact(table)

        return (
            stream.writeStream.foreachBatch(process_and_compact)
            .option("checkpointLocation", f"{store.root}/_streams/{tables[0].name}")
            .trigger(**self._trigger)
            .start()
        )


class ReplaySource(LandingStreamSource):
    """Replays all existing landing data in batches of bounded size to backfill a new store.

    File streams consume whole files, so a table compacted into too few files is repartitioned in
    arrival order. The split files are saved in the store and reused after a restart.
    """

    def __init__(
        self, landing: Landing, store: Store, min_batches: int = REPLAY_BATCHES
    ):
        super().__init__(landing)
        self._root = f"{store.root}/_replay"
        self._batches = min_batches

    def _open(self, table: str) -> DataFrame:
        source = self.landing
        num_batches = max(
            self._batches, math.ceil(source.extent(table).size / REPLAY_BATCH_BYTES)
        )
        if _count_input_files(source, table) < num_batches:
            source = self._pieces(table, num_batches)
        return _read_stream(
            source, table, math.ceil(_count_input_files(source, table) / num_batches)
        )

    def _pieces(self, table: str, num_batches: int) -> Landing:
        """Reuse the table's first complete split or create one, leaving partial splits in place."""
        for attempt in count():
            root = f"{self._root}-{attempt}" if attempt else self._root
            replay_landing = Landing(self.landing.spark, root)
            path = replay_landing.path(table)
            if not replay_landing.files.exists(path):
                self._split(table, num_batches, path)
                return replay_landing
            if replay_landing.files.exists(f"{path}/_SUCCESS"):
                return replay_landing

    def _split(self, table: str, num_batches: int, path: str) -> None:
        batch_bytes = self.landing.extent(table).size // num_batches
        num_files = num_batches * (batch_bytes // REPLAY_FILE_BYTES + 1)
        partitioned_df = self.landing.read(table).repartitionByRange(
            num_files, "landed_at", "seq"
        )
        # Small row groups let multiple tasks read one file in parallel.
        partitioned_df.write.option(
            "parquet.block.size", REPLAY_FILE_BYTES // 8
        ).parquet(path)


def _count_input_files(landing: Landing, table: str) -> int:
    return len(landing.read(table).inputFiles())


def _read_stream(
    landing: Landing, table: str, files_per_batch: int | None
) -> DataFrame:
    reader = landing.spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = landing.path(table)
    # File streams accept a directory or a glob, but not a plain path to a single file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if landing.files.is_file(path) else path
    )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for payloads rejected by the query that maintains ``table``."""
    return QUARANTINE.renamed(f"{table.name}_quarantine")
