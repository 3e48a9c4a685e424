"""The landing zone: raw, unmodified feed data, stored as one Parquet table per feed."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from hashmark.files import PathStats, FileSystem
from hashmark.operators.shaping import filter_by_values
from hashmark.scratch import collect_small
from hashmark.session import configure_session
from hashmark.sources.rosters import read_rosters
from hashmark.sources.stats import FEED_SCHEMA, read_stats

_DELIVERY_SCHEMA = "seq bigint, landed_at timestamp_ntz"

SCHEMAS = {
    "weekly_stats": FEED_SCHEMA,
    "adp_payloads": f"{_DELIVERY_SCHEMA}, season int, source string, teams int, page bigint, "
    "content_type string, payload string",
    "projection_payloads": f"{_DELIVERY_SCHEMA}, season int, week int, page bigint, payload string",
    "team_roster_payloads": f"{_DELIVERY_SCHEMA}, team string, payload string",
    "league_payloads": f"{_DELIVERY_SCHEMA}, league_id string, payload string",
    "league_user_payloads": f"{_DELIVERY_SCHEMA}, league_id string, payload string",
    "matchup_payloads": f"{_DELIVERY_SCHEMA}, league_id string, week int, payload string",
    "adp_files": "file_id bigint, landed_at timestamp_ntz, season int, file_name string, "
    "content string",
    "scoring_rules": "format_name string, stat string, weight double",
    "roster_settings": "lineup_name string, slot string, starters int",
}

# Target compressed input size, in bytes, per parse task and per scan task.
PARSE_TASK_BYTES = 128 * 1024
SCAN_TASK_BYTES = 128 * 1024 * 1024


class Landing:
    """Reader for a landing zone with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def extent(self, table: str) -> PathStats:
        return self.files.extent(self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read a landing table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def documents(self, table: str, **filters: Collection | None) -> DataFrame:
        """Read and filter a table of payloads or files, repartitioning for parsing if needed.

        Parsing costs far more than scanning, so a table too small to give every core a scan task
        is repartitioned across the cores first. Larger tables are parsed without a shuffle.
        """
        df = filter_by_values(self.read(table), **filters)
        size_bytes = self.extent(table).size
        cores = self.spark.sparkContext.defaultParallelism
        if PARSE_TASK_BYTES < size_bytes < cores * SCAN_TASK_BYTES:
            return df.repartition(min(cores, math.ceil(size_bytes / PARSE_TASK_BYTES)))
        return df

    def stats(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read all versions of the weekly box scores, across all file layouts."""
        return filter_by_values(
            read_stats(self.spark, self.path("weekly_stats")), season=seasons
        )

    def rosters(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read all roster entries, across all file layouts."""
        return filter_by_values(
            read_rosters(self.spark, self.path("season_rosters")), season=seasons
        )

    def scoring_formats(self) -> Mapping[str, Mapping[str, float]]:
        """Return scoring rules as ``{format name: {stat: weight}}``."""
        return self._settings("scoring_rules")

    def lineups(self) -> Mapping[str, Mapping[str, int]]:
        """Return lineup settings as ``{lineup name: {position: starters per team}}``."""
        return self._settings("roster_settings")

    def _settings(self, table: str) -> dict:
        settings: dict = {}
        for name, key, value in sorted(
            collect_small(self.read(table), f"rows in {table}")
        ):
            settings.setdefault(name, {})[key] = value
        return settings
