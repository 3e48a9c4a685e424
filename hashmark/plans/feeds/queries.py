"""Queries that parse and validate the landed feeds and files."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs.ingest import read_adp_snapshots
from hashmark.jobs.quarantine import quarantine_all
from hashmark.jobs.user_files import validate_adp_files
from hashmark.operators.shaping import filter_by_values, union_all
from hashmark.plans.datasets import Datasets
from hashmark.sources import adp_files
from hashmark.sources.leagues import MATCHUP_FEED, USER_FEED, explode_payload_objects
from hashmark.sources.open_fields import profile_fields


def _read_feed_entries(data: Datasets, source: str) -> DataFrame:
    return read_adp_snapshots(data.landing, data.store, source)


def _read_file_entries(data: Datasets, *extensions: str) -> DataFrame:
    validated_df = validate_adp_files(data.landing.documents("adp_files"))
    entries_df = adp_files.explode_file_entries(
        filter_by_values(validated_df, extension=extensions)
    )
    return entries_df.select("file_id", "entry_no", "season", *adp_files.FIELDS)


def adp_feed_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the entries from all valid snapshots of the CSV ADP feed."""
    return _read_feed_entries(Datasets(spark, landing_dir), "csv")


def adp_feed_keyed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the entries from all valid snapshots of the keyed ADP feed."""
    return _read_feed_entries(Datasets(spark, landing_dir), "keyed")


def adp_feed_grouped(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the entries from all valid snapshots of the grouped ADP feed."""
    return _read_feed_entries(Datasets(spark, landing_dir), "grouped")


def adp_file_csv(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse ADP entries from user-supplied CSV files, using each file's header."""
    return _read_file_entries(Datasets(spark, landing_dir), "csv")


def adp_file_json(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Parse ADP entries from user-supplied JSON files (records, column-oriented or NDJSON)."""
    return _read_file_entries(Datasets(spark, landing_dir), "json", "ndjson")


def payload_rejects(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Quarantine invalid payloads from all six feeds and list them with rejection reasons."""
    data = Datasets(spark, landing_dir)
    quarantined_df = quarantine_all(data.landing, data.store)
    return quarantined_df.selectExpr(
        "feed", "seq", "reason", "length(payload) AS payload_chars"
    )


def payload_field_census(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Profile the fields and types in the user and matchup feeds to detect schema drift."""
    data = Datasets(spark, landing_dir)
    entries_df = union_all(
        explode_payload_objects(
            feed.snapshots(data.screened(feed)), ["seq"]
        ).selectExpr(f"'{feed.table}' AS feed", "*")
        for feed in (USER_FEED, MATCHUP_FEED)
    )
    return profile_fields(entries_df)
