"""Projection scoring, rest-of-season valuation and comparison with actuals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, last, lead, row_number

from hashmark.functions.points import round_float_noise
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.picking import first_per_key
from hashmark.operators.scoring import PLAYER_WEEK_KEYS, score_weekly
from hashmark.operators.shaping import filter_by_values
from hashmark.operators.valuation import Basis, build_starter_pool, value_shortlist
from hashmark.rules import (
    DEFAULT_STARTERS,
    DEFAULT_TEAMS,
    HALF_PPR,
    REGULAR_WEEKS,
    STARTING_POSITIONS,
)

REMAINING_WEEKS = Basis(
    by=("season", "from_week"), points="remaining_pts", rounded=True
)


def score_projections(
    projections: DataFrame,
    rules: Mapping[str, float] = HALF_PPR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Score projected stat columns as ``projected_pts``, keeping the feed's total as ``feed_pts``."""
    scored = score_weekly(
        projections.withColumnRenamed("fantasy_pts", "feed_pts"), rules
    )
    points_exprs = ["feed_pts", "fantasy_pts AS projected_pts"]
    return scored.selectExpr(
        "page", "entry_no", *PLAYER_WEEK_KEYS, "position", *points_exprs, *keep
    )


def map_to_host_ids(projections: DataFrame, player_directory: DataFrame) -> DataFrame:
    """Replace the feed's player IDs with host IDs, dropping unmapped players."""
    entries = projections.withColumnRenamed("player_id", "tank_id")
    id_mapping = player_directory.filter("sleeper_id IS NOT NULL").selectExpr(
        "tank_id", "sleeper_id AS player_id"
    )
    # Both sides are unpacked from compressed payloads and are many times larger than the planner
    # estimates, so neither is safe to broadcast.
    return join_dimension(entries.hint("merge"), id_mapping, ["tank_id"], "inner").drop(
        "tank_id"
    )


def deduplicate_projections(projections: DataFrame) -> DataFrame:
    """Deduplicate by player and week, keeping the first entry on the lowest page."""
    return first_per_key(projections, PLAYER_WEEK_KEYS, ["page", "entry_no"]).drop(
        "page", "entry_no"
    )


def resolve_host_projections(
    projections: DataFrame, player_directory: DataFrame
) -> DataFrame:
    """Return one projection per host ID and week, ready to join to actuals and rosters."""
    return deduplicate_projections(map_to_host_ids(projections, player_directory))


def value_rest_of_season(
    projections: DataFrame,
    starters: Mapping[str, int] = DEFAULT_STARTERS,
    teams: int = DEFAULT_TEAMS,
) -> DataFrame:
    """Return, for each week, the players projected above replacement for the rest of the season."""
    remaining_window = Window.partitionBy("player_id", "season").orderBy(desc("week"))
    remaining_totals = filter_by_values(projections, week=REGULAR_WEEKS).select(
        *PLAYER_WEEK_KEYS,
        last("position", ignorenulls=True).over(remaining_window).alias("position"),
        row_number().over(remaining_window).alias("weeks_left"),
        round_float_noise(F.sum("projected_pts").over(remaining_window)).alias(
            "remaining_pts"
        ),
        lead("week", default=0).over(remaining_window).alias("week_before"),
    )
    # Backward-fill weeks without a projection from the player's next projected week.
    outlooks = remaining_totals.selectExpr(
        "*", "explode(sequence(tinyint(week_before + 1), week)) AS from_week"
    )
    pool = build_starter_pool(outlooks, REMAINING_WEEKS, starters, teams)
    columns = ["player_id", "position", "weeks_left", "remaining_pts", "vor", "tier"]
    valuations = value_shortlist(pool, REMAINING_WEEKS)
    return valuations.filter("vor > 0").select(*REMAINING_WEEKS.by, *columns)


def compare_to_actuals(projections: DataFrame, actual_points: DataFrame) -> DataFrame:
    """Add ``actual_pts`` and ``surprise`` (actual minus projected), both null until actuals exist."""
    actuals = actual_points.selectExpr(*PLAYER_WEEK_KEYS, "fantasy_pts AS actual_pts")
    comparisons = projections.drop("feed_pts").join(
        hint_shuffle_join(actuals), list(PLAYER_WEEK_KEYS), "left"
    )
    return comparisons.withColumn(
        "surprise", round_float_noise(expr("actual_pts - projected_pts"))
    )


def projection_accuracy(comparisons: DataFrame) -> DataFrame:
    """Compute error metrics by season and position. Subtotals use position ``ALL`` and season 0."""
    with_actuals = filter_by_values(comparisons, position=STARTING_POSITIONS).filter(
        "actual_pts IS NOT NULL"
    )
    # corr() fails instead of returning null when either column is constant.
    correlation = """CASE
        WHEN min(projected_pts) < max(projected_pts) AND min(actual_pts) < max(actual_pts)
        THEN covar_pop(projected_pts, actual_pts)
            / (stddev_pop(projected_pts) * stddev_pop(actual_pts)) END"""
    return (
        with_actuals.selectExpr("*", "projected_pts - actual_pts AS error")
        .rollup("season", "position")
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(error) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr(f"{correlation} AS correlation"),
        )
        .fillna({"season": 0, "position": "ALL"})
    )
