"""Queries that fit a model to the data."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.models import (
    comps,
    draft_plan,
    elo,
    forecasts,
    schedule,
    tiers,
    value_curve,
)
from hashmark.operators.scoring import season_totals
from hashmark.plans.datasets import Datasets
from hashmark.scratch import materialize


def opponent_adjusted_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute schedule-adjusted points per game scored by players and allowed by clubs."""
    return schedule.compute_adjusted_ratings(
        Datasets(spark, landing_dir).games_against_clubs
    )


def team_power_ratings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute weekly Elo ratings for each fantasy team."""
    return elo.compute_power_ratings(Datasets(spark, landing_dir).games)


def playoff_odds(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate each team's probability of a top-six league finish after each week."""
    return elo.playoff_odds(Datasets(spark, landing_dir).games)


def forecast_weekly_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Train a weekly points model on past seasons and backtest it on the latest season."""
    return forecasts.forecast_weekly_points(
        Datasets(spark, landing_dir).positioned_lines()
    )


def calibrate_projections(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Correct the latest season's projections for each position's historical bias."""
    return forecasts.calibrate_projections(
        Datasets(spark, landing_dir).projected_and_actual
    )


def predict_top_finish(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predict next-season top-quartile finish probabilities, backtested on the latest season."""
    data = Datasets(spark, landing_dir)
    totals_df = season_totals(data.season_lines, games=("games", "sum"))
    return forecasts.predict_top_finish(data.positioned(totals_df))


def predict_matchup_winner(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Predict the latest season's matchup win probabilities, training on past projected margins."""
    data = Datasets(spark, landing_dir)
    return forecasts.predict_matchup_winners(data.rosters, materialize(data.projected))


def learn_natural_tiers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cluster players into five tiers per season and position by natural breaks in points."""
    return tiers.assign_natural_tiers(Datasets(spark, landing_dir).players)


def adp_value_curve(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Fit a non-increasing curve of value by draft pick for each position."""
    return value_curve.fit_value_curve(Datasets(spark, landing_dir).drafted)


def approx_player_comps(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find each player-season's five nearest neighbors among other players at that position."""
    data = Datasets(spark, landing_dir)
    return comps.find_player_comps(
        comps.build_stat_profiles(data.weekly, data.crosswalk)
    )


def draft_pick_plan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find the picks that maximize lineup value for each league and draft slot."""
    data = Datasets(spark, landing_dir)
    return draft_plan.build_draft_plans(data.leagues, data.stat_sums, data.adp)
