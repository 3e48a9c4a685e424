"""Queries for player identity resolution across the three ID systems."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import ingest
from hashmark.jobs.team_history import load_team_history
from hashmark.operators import identity, quality
from hashmark.plans.datasets import Datasets


def build_crosswalk(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Map GSIS IDs to host IDs, names and positions for each season."""
    return Datasets(spark, landing_dir).crosswalk


def crosswalk_conflicts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find ID, name and position conflicts hidden by deduplicating to the first roster record."""
    return quality.find_roster_conflicts(Datasets(spark, landing_dir).listings)


def id_overlap(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Measure the GSIS ID overlap between the stats and the crosswalk for each season."""
    data = Datasets(spark, landing_dir)
    return quality.id_overlap(data.stat_ids, data.crosswalk)


def ingest_player_directory(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest and return the projection feed's players with both IDs, name, position and club."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_player_directory(data.landing, data.store)


def player_team_history(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build each player's club and position history by merging roster snapshots year by year."""
    data = Datasets(spark, landing_dir)
    return load_team_history(data.landing, data.store)


def player_identity_clusters(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Group linked IDs into identity clusters to expose chains of incorrectly shared IDs."""
    data = Datasets(spark, landing_dir)
    return identity.build_identity_clusters(data.listings, data.club_listings)
