"""Queries about the draft market."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import ingest
from hashmark.operators import fuzzy, market
from hashmark.plans.datasets import Datasets
from hashmark.sources.adp_feeds import ADP_FEED, market_entries


def ingest_adp(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest and return the latest ADP for all markets, keyed by host ID."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_adp(data.landing, data.store, source=None, teams=None)


def adp_consensus_value(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each player's value to their mean ADP across all markets."""
    data = Datasets(spark, landing_dir)
    return market.attach_adp(
        data.season_values, market.compute_consensus_adp(data.adp)
    ).select(
        "season", "player_id", "position", "vor", "adp", "adp_stdev", "value_vs_adp"
    )


def adp_match_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the ADP entries dropped or duplicated by the exact name join."""
    data = Datasets(spark, landing_dir)
    return market.build_match_report(data.market_entries, data.crosswalk)


def adp_fuzzy_match(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find the closest roster name for each ADP name with no exact match."""
    data = Datasets(spark, landing_dir)
    return fuzzy.fuzzy_match_players(data.market_entries, data.crosswalk)


def adp_movement(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the preseason ADP risers and fallers in each market."""
    valid_df = Datasets(spark, landing_dir).accepted(ADP_FEED)
    return market.compute_adp_movement(market.quotes(market_entries(valid_df)))


def adp_round_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate value over replacement by draft round and position."""
    return market.compute_round_returns(Datasets(spark, landing_dir).drafted)
