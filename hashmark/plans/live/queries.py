"""Queries that replay the landing tables through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hashmark.sources import tables
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store
from hashmark.streaming import health, market, projections, scoreboard, stats
from hashmark.streaming.inbox import LandingStreamSource, ReplaySource


def _replay_to_store(
    spark: SparkSession,
    landing_dir: str,
    start_job: Callable[[LandingStreamSource, Store], StreamingQuery],
) -> Store:
    """Run a streaming job to completion on replayed data and return its new scratch store."""
    store = Store.scratch(spark)
    start_job(
        ReplaySource(Landing(spark, landing_dir), store), store
    ).awaitTermination()
    return store


def stream_weekly_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream box scores into the scored weekly table, handling corrections and redeliveries."""
    store = _replay_to_store(spark, landing_dir, stats.maintain_scored_weeks)
    return store.read(tables.SCORED_WEEKLY).drop("line_id")


def stream_season_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Update season totals and position ranks as stat lines and corrections arrive."""
    store = _replay_to_store(spark, landing_dir, stats.maintain_leaderboard)
    return store.read(tables.LEADERBOARD)


def stream_weekly_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Refresh the top-N start/sit boards as projection snapshots arrive."""
    store = _replay_to_store(spark, landing_dir, projections.maintain_weekly_boards)
    return store.read(tables.WEEKLY_BOARD)


def stream_projection_vs_actual(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Combine the stats and projection streams to compare each player's actuals to projections."""
    store = _replay_to_store(
        spark, landing_dir, projections.maintain_projection_vs_actual
    )
    return store.read(tables.PROJECTION_VS_ACTUAL)


def stream_matchup_scoreboard(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Track each matchup's latest score and lead changes from polled responses."""
    store = _replay_to_store(spark, landing_dir, scoreboard.maintain_scoreboard)
    return store.read(tables.SCOREBOARD)


def stream_adp_alerts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Flag snapshots in which a player's ADP moved by at least one round."""
    store = _replay_to_store(spark, landing_dir, market.maintain_adp_alerts)
    return store.read(tables.ADP_ALERTS)


def stream_feed_health(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Track daily volume, redeliveries and failures for all six response feeds."""
    store = _replay_to_store(spark, landing_dir, health.maintain_feed_health)
    return store.read(tables.FEED_HEALTH)
