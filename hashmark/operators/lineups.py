"""Weekly lineup scoring, optimal lineups and start/sit recommendations.

``rosters`` has one row per team and week, and ``leagues`` one per league with its ``weights`` and
``lineup``. A league's rows come from one payload per week, which bounds every window and array
here. Popular players are rostered in every league, which skews joins on player, so those joins
use ``join_dimension``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    map_from_entries,
    posexplode_outer,
    row_number,
    size,
    struct,
    when,
)

from hashmark.functions.ids import EMPTY_SLOT, distinct_player_ids
from hashmark.functions.points import (
    DECIMALS,
    weighted_points_sql,
    row_weighted_points,
    round_float_noise,
)
from hashmark.operators.identity import attach_position, get_host_players
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.scoring import PLAYER_WEEK_KEYS, sum_weekly_stats
from hashmark.rules import STATS

LEAGUE_WEEK_KEYS = ("league_id", "week")
ENTRY_KEYS = (*LEAGUE_WEEK_KEYS, "entry_no")

# A league has about 3,000 roster spots per season, so each task sorts about 100 MB.
LEAGUES_PER_TASK = 200

_PLAYER_SEASON_KEYS = ["player_id", "season"]
# Bounds a player's array of roster spots in a very large league where every team may roster them.
_TEAMS_PER_LIST = 32


def lineup_slots(rosters: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row per listed starter, with a ``slot`` such as RB2 if the position is known."""
    starters = rosters.selectExpr(
        *ENTRY_KEYS, "season", "roster_id", "posexplode(starters) AS (place, starter)"
    ).selectExpr(
        "*", "place + 1 AS slot_no", f"nullif(starter, '{EMPTY_SLOT}') AS player_id"
    )
    position_index = row_number().over(
        Window.partitionBy(*ENTRY_KEYS, "position").orderBy("slot_no")
    )
    slot = concat("position", position_index.cast("string")).alias("slot")
    return attach_position(starters, crosswalk).select(
        *ENTRY_KEYS, "slot_no", "roster_id", "player_id", "position", slot
    )


def explode_roster_spots(rosters: DataFrame) -> DataFrame:
    """Explode rosters to one row per team-week and distinct player, with a ``started`` flag.

    A team without players keeps one row, with a null ``player_id``.
    """
    exploded = rosters.withColumn(
        "starting", size(distinct_player_ids("starters"))
    ).select(
        "*",
        posexplode_outer(distinct_player_ids("starters", "players")).alias(
            "place", "player_id"
        ),
    )
    return exploded.selectExpr(
        "* EXCEPT (starters, players, starting, place)", "place < starting AS started"
    )


def _repartition_by_league(df: DataFrame, leagues: DataFrame) -> DataFrame:
    """Repartition by league, scaling the partition count with the number of leagues.

    Spark would size partitions by compressed bytes, a tenth of what the rows occupy in a sort.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(parallelism, math.ceil(leagues.count() / LEAGUES_PER_TASK)), "league_id"
    )


def _group_window_sql(keys: Sequence[str], order_by: str) -> tuple[str, str]:
    """Return SQL for an unbounded window over a small group, and for a flag on its first row.

    A window collects arrays with one sort, or none if the rows are already ordered. With
    ``groupBy``, ``collect_list`` sorts all of a task's rows with a copy of their keys, and then
    sorts the resulting arrays.
    """
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    unbounded_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return unbounded_window, f"row_number() OVER ({window_spec}) = 1 AS is_first"


def _group_box_scores(weekly_stats: DataFrame) -> DataFrame:
    """Return one row per player and season, with ``games`` mapping each week to its nine stats."""
    games = collect_list(struct("week", struct(*STATS)))
    weekly_totals = sum_weekly_stats(
        weekly_stats.filter("week IS NOT NULL").repartition(*_PLAYER_SEASON_KEYS)
    )
    return weekly_totals.groupBy(*_PLAYER_SEASON_KEYS).agg(
        map_from_entries(games).alias("games")
    )


def _join_spots_to_games(
    rosters: DataFrame, leagues: DataFrame, players: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Join roster spots to their league's columns and the player's ``game`` that week, if any.

    ``players`` has one row per player and season, with ``games`` keyed by week. A league's spots
    for one player are collected into one row before the join, so its IDs and rules are shuffled
    once per player instead of once per spot.
    """
    spot_struct = f"struct({', '.join(['week', 'entry_no', 'started', *keep])})"
    keys = ["league_id", *_PLAYER_SEASON_KEYS]
    player_window, is_first = _group_window_sql(
        [*keys, f"entry_no DIV {_TEAMS_PER_LIST}"], "week"
    )
    spots_by_player = (
        explode_roster_spots(_repartition_by_league(rosters, leagues))
        .selectExpr(
            *keys, f"collect_list({spot_struct}) {player_window} AS spots", is_first
        )
        .filter("is_first")
        .drop("is_first")
        .join(leagues, "league_id")
    )
    spots_with_games = (
        "transform(spots, spot -> struct(spot, try_element_at(games, spot.week)))"
    )
    return (
        join_dimension(spots_by_player, players, _PLAYER_SEASON_KEYS)
        .selectExpr(
            "* EXCEPT (spots, games)", f"inline({spots_with_games}) AS (spot, game)"
        )
        .selectExpr("* EXCEPT (spot)", "spot.*")
    )


def _score_roster_spots(
    rosters: DataFrame, leagues: DataFrame, players: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Score roster spots as ``pts`` using league weights; ``played`` is false without stats.

    ``players`` contains the output of ``_group_box_scores``.
    """
    rules = leagues.select("league_id", "weights", "lineup")
    return (
        _join_spots_to_games(rosters, rules, players, ["roster_id", *keep])
        .withColumn(
            "pts", round_float_noise(expr(weighted_points_sql("game", "weights")))
        )
        .selectExpr("* EXCEPT (game, weights)", "game IS NOT NULL AS played")
    )


def _sum_points_if(condition: str, name: str, over_clause: str = "") -> Column:
    return expr(
        f"round(sum(if({condition}, pts, 0)) {over_clause}, {DECIMALS}) AS {name}"
    )


def lineup_points(
    rosters: DataFrame, leagues: DataFrame, weekly_stats: DataFrame
) -> DataFrame:
    """Score each lineup and bench from actual stats. ``gap`` is reported minus starter points."""
    reported = rosters.withColumn("reported_pts", coalesce("custom_points", "points"))
    spots = _score_roster_spots(
        reported, leagues, _group_box_scores(weekly_stats), keep=["reported_pts"]
    )
    by_team = spots.repartition("league_id").groupBy(*ENTRY_KEYS, "roster_id")
    return by_team.agg(
        _sum_points_if("started", "starter_pts"),
        _sum_points_if("NOT started", "bench_pts"),
        expr("int(count_if(started AND NOT played)) AS idle_starters"),
        expr("max(reported_pts) AS reported_pts"),
    ).withColumn("gap", round_float_noise(expr("reported_pts - starter_pts")))


def _flag_optimal_starters(
    spots: DataFrame, leagues: DataFrame, points: str
) -> DataFrame:
    """Flag each position's top players as ``chosen``, up to the league's starting slot count."""
    rank_window = Window.partitionBy(*ENTRY_KEYS, "position").orderBy(
        desc(points), "player_id"
    )
    candidates = spots.withColumn("openings", expr("coalesce(lineup[position], 0)"))
    is_chosen = row_number().over(rank_window) <= col("openings")
    # Partitioning by league alone keeps a player's weeks adjacent, so they compress well.
    return _repartition_by_league(candidates, leagues).withColumn("chosen", is_chosen)


def best_ball_lineups(
    rosters: DataFrame,
    leagues: DataFrame,
    weekly_stats: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Return each team's optimal valid lineup in hindsight and the actual lineup's shortfall."""
    positions = get_host_players(crosswalk).drop("player_name")
    spots = _score_roster_spots(
        rosters,
        leagues,
        _group_box_scores(weekly_stats).join(positions, _PLAYER_SEASON_KEYS, "full"),
    )
    # Flagging the optimal starters already leaves the rows sorted by team and position.
    team_window, is_first = _group_window_sql(ENTRY_KEYS, "position")
    team_totals = _flag_optimal_starters(spots, leagues, "pts").select(
        *ENTRY_KEYS,
        "roster_id",
        expr(f"collect_list(if(chosen, player_id, NULL)) {team_window} AS best_lineup"),
        _sum_points_if("chosen", "best_pts", team_window),
        _sum_points_if("started", "starter_pts", team_window),
        expr(is_first),
    )
    missed_points = f"round(best_pts - starter_pts, {DECIMALS}) AS missed_pts"
    return team_totals.filter("is_first").selectExpr(
        *ENTRY_KEYS,
        "roster_id",
        "sort_array(best_lineup) AS best_lineup",
        "best_pts",
        missed_points,
    )


def filter_to_projected_weeks(df: DataFrame, projections: DataFrame) -> DataFrame:
    """Keep rows whose season and week have at least one projection."""
    # Safe to broadcast: at most one row per calendar week.
    weeks = broadcast(projections.select("season", "week").distinct())
    return df.join(weeks, ["season", "week"], "left_semi")


def _join_spots_to_projections(
    rosters: DataFrame, leagues: DataFrame, projections: DataFrame
) -> DataFrame:
    """Join roster spots to ``projections``, which has one row per player and week."""
    games = collect_list(
        struct("week", struct(*projections.drop(*PLAYER_WEEK_KEYS).columns))
    )
    by_player_season = projections.filter("week IS NOT NULL").groupBy(
        *_PLAYER_SEASON_KEYS
    )
    players = hint_shuffle_join(
        by_player_season.agg(map_from_entries(games).alias("games"))
    )
    spots = _join_spots_to_games(
        filter_to_projected_weeks(rosters, projections), leagues, players
    )
    return spots.selectExpr("* EXCEPT (game)", "game.*")


def _recommend_lineup_changes(spots: DataFrame, leagues: DataFrame) -> DataFrame:
    return (
        _flag_optimal_starters(spots, leagues, "projected_pts")
        .filter("chosen != started")
        .selectExpr(
            *ENTRY_KEYS,
            "player_id",
            "position",
            "projected_pts",
            "if(chosen, 'start', 'sit') AS advice",
        )
    )


def start_sit_advice(
    rosters: DataFrame, leagues: DataFrame, projections: DataFrame
) -> DataFrame:
    """Return the start/sit changes that maximize each lineup's projected points."""
    spots = _join_spots_to_projections(
        rosters, leagues.select("league_id", "lineup"), projections
    )
    return _recommend_lineup_changes(spots, leagues)


def league_start_sit_advice(
    rosters: DataFrame, leagues: DataFrame, projected_stats: DataFrame
) -> DataFrame:
    """Return start/sit changes, scoring the projected stats with each league's own weights."""
    rules = leagues.select("league_id", "lineup", "weights")
    spots = _join_spots_to_projections(
        rosters, rules, projected_stats.selectExpr("*", "true AS projected")
    )
    points = when(col("projected"), round_float_noise(row_weighted_points("weights")))
    return _recommend_lineup_changes(spots.withColumn("projected_pts", points), leagues)
