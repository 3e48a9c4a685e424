"""Forecast models trained on earlier seasons and applied to a held-out season.

Row order causes small floating-point differences in the coefficients. Where predictions must be
exactly reproducible, values are rounded to a precision much coarser than that noise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from hashmark.functions.ids import distinct_player_ids
from hashmark.functions.points import DECIMALS, weighted_points
from hashmark.functions.sql import literal
from hashmark.models.regression import (
    fit_linear,
    fit_logistic,
    linear_predictor_sql,
    probability,
)
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.lineups import filter_to_projected_weeks
from hashmark.operators.matchups import MATCHUP_KEYS, games
from hashmark.operators.ordering import rank_rows
from hashmark.operators.scoring import PLAYER_WEEK_KEYS
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import HALF_PPR, STARTING_POSITIONS
from hashmark.scratch import materialize

# Stats that track a player's workload, and so are more stable than touchdowns and turnovers.
WORKLOAD_STATS = ("pass_yds", "rush_yds", "rec_rec", "rec_yds")

# Lookback windows, measured in a player's preceding games.
FEATURE_WINDOWS = {"career": "UNBOUNDED", "year": 16, "recent": 4}

# Prior weights, in games, for shrinking the window means and the season-to-date mean.
WINDOW_PRIOR_GAMES = 0.5
SEASON_PRIOR_GAMES = 6.0

FORECAST_RIDGE_PENALTY = 1.0


def _get_latest_season(df: DataFrame) -> int:
    return df.selectExpr("coalesce(max(season), 0)").first()[0]


def _shrunk_residual_sql(
    metric: str, baseline: str, prior_games: float, lookback: object, partition_by: str
) -> str:
    """Build SQL for the mean of ``metric - baseline`` over earlier games, shrunk towards 0."""
    frame = f"ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY {partition_by} ORDER BY season, week {frame})"
    residual_sum = (
        f"coalesce(sum({metric}) {window}, 0) - ({baseline}) * count(*) {window}"
    )
    return f"({residual_sum}) / (count(*) {window} + {literal(prior_games)})"


def _add_form_features(player_games: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add features computed from strictly earlier games. Return the DataFrame and feature names."""
    window_features, season_features = {}, {}
    for metric in ("pts", "work"):
        position_mean = f"usual_{metric}"
        for window, lookback in FEATURE_WINDOWS.items():
            window_features[f"{metric}_{window}"] = _shrunk_residual_sql(
                metric, position_mean, WINDOW_PRIOR_GAMES, lookback, "player_id"
            )
        career_mean = f"{position_mean} + {metric}_career"
        season_features[f"{metric}_season"] = _shrunk_residual_sql(
            metric, career_mean, SEASON_PRIOR_GAMES, "UNBOUNDED", "player_id, season"
        )
    for features in (window_features, season_features):
        player_games = player_games.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in features.items()]
        )
    return player_games, [*window_features, *season_features]


def forecast_weekly_points(weekly_stats: DataFrame) -> DataFrame:
    """Forecast every game of the latest season from the player's strictly earlier games.

    The features are rolling means of points and workload points over several windows, shrunk
    towards the position mean for small samples. Their coefficients are fitted on earlier seasons.
    """
    workload = weighted_points({stat: HALF_PPR[stat] for stat in WORKLOAD_STATS})
    player_games = materialize(
        filter_by_values(weekly_stats, position=STARTING_POSITIONS)
        .groupBy(*PLAYER_WEEK_KEYS, "position")
        .agg(
            expr(f"round(sum(fantasy_pts), {DECIMALS}) AS pts"),
            F.sum(workload).alias("work"),
        )
    )
    latest_season = _get_latest_season(player_games)
    mean_exprs = [
        expr(f"round(avg({name}), {DECIMALS}) AS usual_{name}")
        for name in ("pts", "work")
    ]
    # Safe to broadcast: at most one row per starting position.
    position_means = broadcast(
        player_games.filter(f"season < {latest_season}")
        .groupBy("position")
        .agg(*mean_exprs)
    )
    examples, features = _add_form_features(
        player_games.join(position_means, "position", "left").fillna(0.0)
    )
    examples = materialize(
        examples.selectExpr("*", "usual_pts + pts_career AS career_mean")
    )

    # Fit residuals from the career mean, so predictions fall back to it without training data.
    # Higher scores have higher variance, so games are weighted accordingly.
    training = examples.filter(f"season < {latest_season}")
    weight = "(1 / (4 + abs(career_mean)))"
    coefficients = fit_linear(
        training, features, "(pts - career_mean)", FORECAST_RIDGE_PENALTY, weight
    )
    correction_sql = linear_predictor_sql(features, coefficients.round(DECIMALS))
    return examples.filter(f"season = {latest_season}").selectExpr(
        "season",
        "week",
        "player_id",
        "position",
        "pts AS actual_pts",
        f"round(career_mean + {correction_sql}, {DECIMALS}) AS predicted_pts",
    )


def calibrate_projections(projected_vs_actual: DataFrame) -> DataFrame:
    """Calibrate the latest season's projections by regressing actual on projected per position."""
    projections = materialize(
        filter_by_values(projected_vs_actual, position=STARTING_POSITIONS).drop(
            "surprise"
        )
    )
    latest_season = _get_latest_season(projections)
    has_variance = "min(projected_pts) < max(projected_pts)"
    # Safe to broadcast: at most one row per starting position.
    position_fits = (
        projections.filter(f"season < {latest_season} AND actual_pts IS NOT NULL")
        .groupBy("position")
        .agg(
            expr("count(*) AS train_pairs"),
            expr(
                f"if({has_variance}, regr_slope(actual_pts, projected_pts), 1) AS slope"
            ),
            expr(
                f"if({has_variance}, regr_intercept(actual_pts, projected_pts), 0) AS intercept"
            ),
        )
    )
    return (
        projections.filter(f"season = {latest_season}")
        .join(broadcast(position_fits), "position", "left")
        .fillna({"train_pairs": 0, "slope": 1.0, "intercept": 0.0})
        .selectExpr(
            "season",
            "week",
            "player_id",
            "position",
            "projected_pts",
            "train_pairs",
            "slope",
            "intercept",
            "intercept + slope * projected_pts AS calibrated_pts",
        )
    )


def predict_top_finish(season_totals: DataFrame) -> DataFrame:
    """Predict each prior-season player's probability of a top-quartile finish in the latest season.

    ``season_totals`` must include ``position`` and ``games``. The features are a player's scaled
    rank by total points and standardized points per game, for the season and the career to date.
    Each is normalized within its own season, so the latest season never leaks into a prediction.
    """
    group_keys = ["season", "position"]
    players = materialize(
        filter_by_values(season_totals, position=STARTING_POSITIONS).selectExpr(
            "*", "sqrt(greatest(fantasy_pts_season / games, 0)) AS pace"
        )
    )
    latest_season = _get_latest_season(players)
    # Safe to broadcast: at most one row per season and starting position.
    group_stats = players.groupBy(*group_keys).agg(
        expr("count(*) AS field"),
        expr("avg(pace) AS centre"),
        expr("stddev_pop(pace) AS scale"),
    )
    ranked = rank_rows(
        players, group_keys, "fantasy_pts_season", "place", spread_by="player_id"
    )
    career_window = "OVER (PARTITION BY player_id ORDER BY season)"
    examples = materialize(
        ranked.join(broadcast(group_stats), group_keys)
        .selectExpr("*", "if(scale > 1e-9, tanh((pace - centre) / scale), 0) AS edge")
        .selectExpr(
            "*",
            f"lead(struct(season, 4 * (place - 1) < field AS top)) {career_window} AS next",
        )
        .selectExpr(
            "season",
            "player_id",
            "position",
            "coalesce(next.season = season + 1 AND next.top, false) AS label",
            "2 - 4D * (place - 0.5D) / field AS standing",
            "edge",
            f"sum(edge * games) {career_window} / (sum(games) {career_window} + 2) AS career_edge",
        )
    )
    features = ["1D", "standing", "edge", "career_edge"]
    training = examples.filter(f"season <= {latest_season - 2}")
    coefficients = fit_logistic(training, features, "label", penalty=1.0).round(
        DECIMALS
    )
    return examples.filter(f"season = {latest_season - 1}").selectExpr(
        "season",
        "player_id",
        "position",
        "label",
        f"round({probability(features, coefficients)}, {DECIMALS}) AS probability",
    )


def predict_matchup_winners(rosters: DataFrame, projections: DataFrame) -> DataFrame:
    """Predict win probabilities for the latest season's games from the projected point margin."""
    lineups = filter_to_projected_weeks(rosters, projections).withColumn(
        "starters", distinct_player_ids("starters")
    )
    starters = games(lineups, keep=["starters"]).selectExpr(
        *MATCHUP_KEYS,
        "season",
        "a.roster_id AS roster_a",
        "b.roster_id AS roster_b",
        "if(a.score = b.score, NULL, a.score > b.score) AS a_won",
        "size(a.starters) AS on_side_a",
        "posexplode_outer(concat(a.starters, b.starters)) AS (place, player_id)",
    )
    margin_sql = (
        "coalesce(sum(if(place < on_side_a, projected_pts, -projected_pts)), 0)"
    )
    margins = materialize(
        join_dimension(starters, hint_shuffle_join(projections), PLAYER_WEEK_KEYS)
        .groupBy(*MATCHUP_KEYS, "season", "roster_a", "roster_b", "a_won")
        .agg(expr(f"round({margin_sql}, {DECIMALS}) AS margin"))
    )
    latest_season = _get_latest_season(margins)
    training = margins.filter(f"season < {latest_season} AND a_won IS NOT NULL")
    (beta,) = fit_logistic(training, ["margin"], "a_won", penalty=1.0).tolist()
    return margins.filter(f"season = {latest_season}").selectExpr(
        *MATCHUP_KEYS,
        "roster_a",
        "roster_b",
        "margin",
        f"{literal(beta)} AS beta",
        f"{probability(['margin'], [beta])} AS win_prob",
        "a_won",
    )
