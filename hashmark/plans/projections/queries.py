"""Queries about projected stats and points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hashmark.jobs import ingest
from hashmark.operators import outlook
from hashmark.operators.scoring import season_totals
from hashmark.plans.datasets import Datasets
from hashmark.sources.projections import (
    PROJECTION_FEED,
    explode_projected_stats,
    parse_projection_entries,
)


def ingest_projections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest and return the latest projected points per player and week."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_projections(data.landing, data.store)


def projection_flatten(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flatten all projection snapshots to stat names and numeric values, including unknown keys."""
    return explode_projected_stats(
        Datasets(spark, landing_dir).screened(PROJECTION_FEED)
    )


def projection_stat_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the latest projections as box scores, for use with custom rules or assumptions."""
    return Datasets(spark, landing_dir).projected_stats


def projected_season_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sum the feed-provided projected points per player-season and count the weeks covered."""
    weekly_df = parse_projection_entries(
        Datasets(spark, landing_dir).newest(PROJECTION_FEED)
    )
    totals_df = season_totals(weekly_df, weeks=("week", "nunique"))
    return totals_df.withColumn("weeks", col("weeks").cast("int"))


def projections_rescored(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return projections scored with half-PPR rules and keyed by host ID."""
    return Datasets(spark, landing_dir).projected


def rest_of_season_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the players with projected rest-of-season value as of each week."""
    return outlook.value_rest_of_season(Datasets(spark, landing_dir).projected)


def projection_accuracy(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Evaluate projections against actual points by season and position."""
    return outlook.projection_accuracy(
        Datasets(spark, landing_dir).projected_and_actual
    )
