"""Queries about value over replacement, by season and by week."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hashmark.jobs import seasons, sync
from hashmark.operators import trends, valuation
from hashmark.operators.shaping import union_all
from hashmark.operators.valuation import SEASON_TOTALS, Tiering
from hashmark.plans.datasets import Datasets
from hashmark.sources.tables import TOTALS

LEAGUE_SIZES = (8, 10, 12, 14)
BAND_WIDTHS = (20, 1)


def season_vor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Store season totals, then store and return each player's value and tier."""
    data = Datasets(spark, landing_dir)
    data.store.write(TOTALS, data.totals)
    return seasons.store_season_values(data.landing, data.store)


def season_rebuild_resume(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rebuild all seasons in two runs, pausing after one season's totals, and reconcile them."""
    data = Datasets(spark, landing_dir)
    first_run_steps = len(sync.fingerprint_landed_seasons(data.landing)) + 1
    sync.rebuild_history(data.landing, data.store, max_steps=first_run_steps)
    return sync.rebuild_history(data.landing, data.store)


def vor_incremental_refresh(
    spark: SparkSession, landing_dir: str, since: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Return changes in points, value or tier from box scores landed at or after ``since``."""
    data = Datasets(spark, landing_dir)
    is_late = f"landed_at >= timestamp_ntz '{since}'"
    seasons.merge_stat_lines(
        data.landing, data.store, data.raw_stats.filter(f"NOT {is_late}")
    )
    return seasons.merge_stat_lines(
        data.landing, data.store, data.raw_stats.filter(is_late)
    )


def replacement_levels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute replacement-level points per season, lineup format, position and league size."""
    data = Datasets(spark, landing_dir)
    lineups_df = data.landing.lineups()
    return valuation.compute_replacement_levels(
        data.players, lineups_df, LEAGUE_SIZES, SEASON_TOTALS
    )


def starter_pool(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the league-wide starters and the replacement player for each position."""
    data = Datasets(spark, landing_dir)
    return valuation.build_starter_pool(
        data.positioned(data.totals), SEASON_TOTALS
    ).select(
        "season",
        "position",
        "pool_rank",
        "player_id",
        "fantasy_pts_season",
        "is_replacement",
    )


def tier_fixed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assign tiers using wide and narrow fixed-width bands of points below replacement level."""
    values_df = Datasets(spark, landing_dir).season_values
    return union_all(
        values_df.withColumns(
            {"width": lit(width), "tier": Tiering("fixed", width).column()}
        )
        for width in BAND_WIDTHS
    ).select("width", "season", "player_id", "position", "vor", "tier")


def vor_by_scoring_format(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute season VOR for each scoring format and compare it to the half-PPR baseline."""
    data = Datasets(spark, landing_dir)
    return valuation.value_by_format(data.stat_sums, data.landing.scoring_formats())


def weekly_vor(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare each player's weekly points to that week's replacement level."""
    return Datasets(spark, landing_dir).weekly_values.select(
        "season",
        "week",
        "player_id",
        "position",
        "fantasy_pts",
        "replacement_pts",
        "vor",
        "tier",
    )


def player_form(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute recent form, running total and above-replacement streak per player and week."""
    return trends.player_form(Datasets(spark, landing_dir).weekly_values)


def player_consistency(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize each player's weekly floor, ceiling, booms and busts, which season totals hide."""
    return trends.player_consistency(Datasets(spark, landing_dir).weekly_values)


def tier_transitions(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarize tier transitions between consecutive seasons."""
    return trends.tier_transitions(Datasets(spark, landing_dir).season_values)


def points_allowed_by_position(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Rank clubs by points allowed to each position."""
    return trends.compute_points_allowed(
        Datasets(spark, landing_dir).games_against_clubs
    )


def approx_points_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute percentiles of weekly points per season and position as scoring benchmarks."""
    return trends.compute_points_quantiles(
        Datasets(spark, landing_dir).positioned_lines()
    )
