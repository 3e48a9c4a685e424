"""Queries about weekly lineups and rosters across all leagues."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.models.trades import find_best_trades
from hashmark.operators import lineups, ownership, pairs
from hashmark.operators.league_values import assign_league_formats
from hashmark.plans.datasets import Datasets
from hashmark.scratch import materialize


def lineup_slots(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Assign starters to named lineup slots such as QB1, RB1 and RB2."""
    data = Datasets(spark, landing_dir)
    return lineups.lineup_slots(data.rosters, data.crosswalk)


def lineup_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Score each lineup with its league's rules and reconcile against the host's score."""
    data = Datasets(spark, landing_dir)
    return lineups.lineup_points(data.rosters, data.leagues, data.weekly)


def best_ball_lineups(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each team's optimal lineup by actual points and the points left on the bench."""
    data = Datasets(spark, landing_dir)
    return lineups.best_ball_lineups(
        data.rosters, data.leagues, data.weekly, data.crosswalk
    )


def start_sit_advice(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recommend players for each team to start or bench based on weekly projections."""
    data = Datasets(spark, landing_dir)
    return lineups.start_sit_advice(
        data.rosters, data.leagues, materialize(data.projected)
    )


def league_start_sit_advice(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return start/sit advice using each league's rules, logging leagues that score no stats."""
    data = Datasets(spark, landing_dir)
    projections_df = materialize(data.projected_lines)
    return lineups.league_start_sit_advice(
        data.rosters, assign_league_formats(data.leagues), projections_df
    )


def trade_finder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Find each team's best one-for-one trade with a rest-of-season gain for both sides."""
    data = Datasets(spark, landing_dir)
    return find_best_trades(data.rosters, data.leagues, data.projected_lines)


def waiver_targets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top three projected free agents per league, week and position."""
    data = Datasets(spark, landing_dir)
    return ownership.waiver_targets(data.rosters, materialize(data.projected))


def player_ownership(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute weekly roster and start rates for each player."""
    return ownership.player_ownership(Datasets(spark, landing_dir).rosters)


def roster_moves(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Detect adds, drops and trades between consecutive weeks."""
    return ownership.roster_moves(Datasets(spark, landing_dir).rosters)


def roster_move_returns(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute the rest-of-season gain or loss from each add and drop."""
    data = Datasets(spark, landing_dir)
    return ownership.compute_move_returns(
        ownership.roster_moves(data.rosters), data.leagues, data.weekly
    )


def approx_player_reach(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the distinct leagues and teams that rostered each player, per season and overall."""
    return ownership.count_player_ownership(Datasets(spark, landing_dir).rosters)


def approx_starter_pairs(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the 100 player pairs most often started together in each season."""
    return pairs.find_top_starter_pairs(Datasets(spark, landing_dir).rosters)
