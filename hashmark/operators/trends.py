"""Valuation trends over time: form, consistency, tier transitions and opponent strength.

Each window covers one player's weeks or seasons, so its size is bounded by the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lag, lit, row_number

from hashmark.functions.points import DECIMALS, round_float_noise
from hashmark.operators.ordering import rank_rows
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import STARTING_POSITIONS, UNRANKED_TIER
from hashmark.scratch import materialize

FORM_WEEKS = 4
PERCENTILES = (10, 25, 50, 75, 90, 99)
SKETCH_ACCURACY = 2000

# Sentinel tier for a player who is absent from the following season.
ABSENT_TIER = 0


def player_form(weekly_values: DataFrame) -> DataFrame:
    """Compute the previous score, running total, recent form and current streak per player-week.

    Form is the rolling average over games played in the last four calendar weeks. The streak counts
    consecutive games above replacement, and a week off does not break it.
    """
    season_window = Window.partitionBy("player_id", "season").orderBy("week")
    form_window = season_window.rangeBetween(1 - FORM_WEEKS, 0)
    total_pts = F.sum("fantasy_pts")
    game_count = count("fantasy_pts")
    last_streak_reset = expr("max(if(vor > 0, 0, game))").over(season_window)
    return weekly_values.withColumn("game", row_number().over(season_window)).select(
        "season",
        "week",
        "player_id",
        "fantasy_pts",
        lag("fantasy_pts").over(season_window).alias("previous_pts"),
        round_float_noise(total_pts.over(season_window)).alias("to_date_pts"),
        (
            round_float_noise(total_pts.over(form_window))
            / game_count.over(form_window)
        ).alias("form_pts"),
        (col("game") - last_streak_reset).alias("streak"),
    )


def player_consistency(weekly_values: DataFrame) -> DataFrame:
    """Compute the weekly floor, median, ceiling and boom/bust counts per player-season."""
    valued = weekly_values.filter("vor IS NOT NULL")
    player_seasons = valued.groupBy("season", "player_id", "position").agg(
        expr("int(count(*)) AS games"),
        expr("percentile(fantasy_pts, array(0.1, 0.5, 0.9)) AS spread"),
        expr("int(count_if(tier = 1)) AS boom_weeks"),
        expr("int(count_if(fantasy_pts < replacement_pts / 2)) AS bust_weeks"),
        expr("sum(greatest(vor, 0)) AS best_ball_vor"),
    )
    return player_seasons.selectExpr(
        "season",
        "player_id",
        "position",
        "games",
        f"round(spread[0], {DECIMALS}) AS floor_pts",
        f"round(spread[1], {DECIMALS}) AS median_pts",
        f"round(spread[2], {DECIMALS}) AS ceiling_pts",
        "boom_weeks",
        "bust_weeks",
        "best_ball_vor",
    )


def compute_points_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate percentiles of stat line points per season and position with a mergeable sketch.

    Each result is an observed score, with a rank error of at most 0.1% of the group size.
    """
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    groups = scored.filter("position IS NOT NULL").groupBy("season", "position")
    return (
        groups.agg(
            expr("count(*) AS row_count"),
            expr(
                f"percentile_approx(fantasy_pts, array({fractions_sql}), {SKETCH_ACCURACY}) AS scores"
            ),
        )
        .withColumn("labels", lit(list(percentiles)))
        .selectExpr(
            "*", "explode(map_from_arrays(labels, scores)) AS (percentile, pts)"
        )
        .select("season", "position", "percentile", "row_count", "pts")
    )


def tier_transitions(valued: DataFrame) -> DataFrame:
    """Count the players in each tier-to-tier transition between consecutive seasons."""
    next_season = valued.selectExpr(
        "smallint(season - 1) AS season",
        "player_id",
        f"coalesce(tier, {UNRANKED_TIER}) AS to_tier",
        "double(fantasy_pts_season) AS next_pts",
    )
    # Safe to broadcast: at most one row per season.
    seasons_with_next = broadcast(next_season.select("season").distinct())
    transitions = (
        valued.filter("vor IS NOT NULL")
        .join(seasons_with_next, "season", "left_semi")
        .join(next_season, ["season", "player_id"], "left")
        .fillna({"to_tier": ABSENT_TIER, "next_pts": 0.0})
        .groupBy("position", expr("tier AS from_tier"), "to_tier")
        .agg(
            expr("count(*) AS players"),
            expr("avg(next_pts - fantasy_pts_season) AS change"),
        )
    )
    return transitions.selectExpr(
        "* EXCEPT (change)",
        "players / sum(players) OVER (PARTITION BY position, from_tier) AS share",
        "change AS mean_pts_change",
    )


def leaderboard(totals: DataFrame) -> DataFrame:
    """Add ``position_rank`` by season points. Ties share a rank; null positions get a null rank."""
    players = materialize(totals)
    group_keys = ["season", "position"]
    ranked = rank_rows(
        players,
        group_keys,
        "fantasy_pts_season",
        "position_rank",
        spread_by="player_id",
    )
    return ranked.withColumn(
        "position_rank", expr("if(position IS NULL, NULL, position_rank)")
    )


def games_against_clubs(scored: DataFrame) -> DataFrame:
    """Return the scored lines at starting positions that have a non-null ``opponent_team``."""
    games = filter_by_values(scored, position=STARTING_POSITIONS).filter(
        "opponent_team IS NOT NULL"
    )
    return games.select(
        "season", "week", "position", "player_id", "opponent_team", "fantasy_pts"
    )


def compute_points_allowed(games: DataFrame) -> DataFrame:
    """Compute the points each club allows per position; ``ease_rank`` 1 is the easiest opponent."""
    opponent_totals = games.groupBy("season", "opponent_team", "position").agg(
        expr("size(collect_set(week)) AS games"),
        round_float_noise(F.sum("fantasy_pts")).alias("pts_allowed"),
    )
    per_game = materialize(
        opponent_totals.withColumn(
            "pts_per_game", round_float_noise(expr("pts_allowed / games"))
        )
    )
    ranked = rank_rows(
        per_game,
        ["season", "position"],
        "pts_per_game",
        "ease_rank",
        spread_by="opponent_team",
    )
    return ranked.withColumn("ease_rank", expr("int(ease_rank)"))
