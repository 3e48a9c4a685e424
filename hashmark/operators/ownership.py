"""Player ownership, roster moves and waiver targets, within and across leagues."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    collect_list,
    desc,
    expr,
    flatten,
)

from hashmark.functions.ids import distinct_player_ids
from hashmark.functions.points import row_weighted_points, round_float_noise
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.lineups import filter_to_projected_weeks
from hashmark.operators.picking import top_per_group
from hashmark.operators.scoring import PLAYER_WEEK_KEYS, sum_weekly_stats
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import STARTING_POSITIONS, STATS
from hashmark.scratch import materialize

WAIVER_TARGETS = 3

# Maximum number of ranked projections to broadcast. Larger rankings use a shuffle join.
MAX_BROADCAST_RANKS = 200_000

_LEAGUE_WEEK_KEYS = ("league_id", "season", "week")


def _collect_distinct_elements(ids: Column) -> Column:
    """Aggregate arrays into their distinct elements. Use only on groups within a single league."""
    return array_distinct(flatten(collect_list(ids)))


def aggregate_league_week_players(rosters: DataFrame) -> DataFrame:
    """Collect the players ``started`` and ``rostered`` by any team, per league and week."""
    return rosters.groupBy(*_LEAGUE_WEEK_KEYS).agg(
        _collect_distinct_elements(distinct_player_ids("starters")).alias("started"),
        _collect_distinct_elements(distinct_player_ids("starters", "players")).alias(
            "rostered"
        ),
    )


def player_ownership(rosters: DataFrame) -> DataFrame:
    """Compute the count and share of leagues that roster and start each player, per week."""
    # Append a null sentinel player to every league; its count is the total number of leagues.
    league_players = aggregate_league_week_players(rosters).selectExpr(
        "season",
        "week",
        "size(started) AS starting",
        "posexplode(array_append(array_union(started, rostered), NULL)) AS (place, player_id)",
    )
    counts = materialize(
        league_players.groupBy(*PLAYER_WEEK_KEYS).agg(
            expr("count(*) AS leagues_rostered"),
            expr("count_if(place < starting) AS leagues_started"),
        )
    )
    # Safe to broadcast: at most one row per calendar week.
    league_totals = counts.filter("player_id IS NULL").selectExpr(
        "season", "week", "leagues_rostered AS leagues"
    )
    return (
        counts.filter("player_id IS NOT NULL")
        .join(broadcast(league_totals), ["season", "week"])
        .selectExpr(
            "* EXCEPT (leagues)",
            "leagues_rostered / leagues AS rostered_share",
            "leagues_started / leagues_rostered AS start_share",
        )
    )


def count_player_ownership(rosters: DataFrame) -> DataFrame:
    """Count the leagues and teams that ever rostered each player, per season and overall (season 0).

    The counts are exact. A league belongs to one season, so they are additive once its weeks are
    deduplicated, which is cheaper than keeping a sketch for every player.
    """
    by_team = rosters.repartition("league_id").groupBy(
        "league_id", "season", "roster_id"
    )
    per_league = (
        by_team.agg(
            _collect_distinct_elements(distinct_player_ids("players")).alias("held")
        )
        .selectExpr("league_id", "season", "roster_id", "explode(held) AS player_id")
        .groupBy("league_id", "season", "player_id")
        .agg(expr("count(roster_id) AS teams"))
    )
    return (
        per_league.selectExpr(
            "explode(array(season, 0S)) AS season", "player_id", "teams"
        )
        .groupBy("season", "player_id")
        .agg(expr("count(*) AS leagues"), expr("sum(teams) AS teams"))
    )


def roster_moves(rosters: DataFrame) -> DataFrame:
    """Return adds and drops between consecutive weeks, with the counterparty team if any."""
    weekly_rosters = (
        rosters.filter("roster_id IS NOT NULL AND players IS NOT NULL")
        .repartition("league_id")
        .groupBy("league_id", "roster_id", "week")
        .agg(_collect_distinct_elements(distinct_player_ids("players")).alias("held"))
    )
    team_window = Window.partitionBy("league_id", "roster_id").orderBy("week")
    changes_expr = """stack(2,
        'add', array_except(held, before.held), 'drop', array_except(before.held, held))"""
    moves = (
        weekly_rosters.withColumn(
            "before", expr("lag(struct(week, held))").over(team_window)
        )
        .filter("before.week = week - 1")
        .selectExpr(
            "league_id", "week", "roster_id", f"{changes_expr} AS (move, moved)"
        )
        .selectExpr(
            "league_id", "week", "roster_id", "explode(moved) AS player_id", "move"
        )
    )
    player_window = "OVER (PARTITION BY league_id, week, player_id)"
    dropped_by, added_by = (
        f"min(if(move = '{move}', roster_id, NULL)) {player_window}"
        for move in ("drop", "add")
    )
    return moves.selectExpr(
        "*", f"if(move = 'add', {dropped_by}, {added_by}) AS other_roster_id"
    )


def compute_move_returns(
    moves: DataFrame, leagues: DataFrame, weekly_stats: DataFrame
) -> DataFrame:
    """Compute each added or dropped player's points from that week on, using the league's weights.

    ``gain`` is those points for an add and their negative for a drop. Each player's remaining
    stats are pre-aggregated, so a move costs one lookup regardless of how many weeks remain.
    """
    remaining_window = "OVER (PARTITION BY player_id, season ORDER BY week DESC)"
    remaining_stats = (
        sum_weekly_stats(weekly_stats)
        .selectExpr(
            "season",
            "player_id",
            f"sequence(tinyint(lead(week, 1, 0) {remaining_window} + 1), week) AS weeks",
            f"row_number() {remaining_window} AS games_after",
            *[f"sum({stat}) {remaining_window} AS {stat}" for stat in STATS],
        )
        .selectExpr("* EXCEPT (weeks)", "explode(weeks) AS week")
    )
    moves_with_weights = moves.join(
        leagues.select("league_id", "season", "weights"), "league_id"
    )
    return (
        join_dimension(moves_with_weights, remaining_stats, PLAYER_WEEK_KEYS)
        .withColumn("pts_after", round_float_noise(row_weighted_points("weights")))
        .selectExpr(
            *moves.columns,
            "coalesce(games_after, 0) AS games_after",
            "pts_after",
            "if(move = 'add', pts_after, 0 - pts_after) AS gain",
        )
    )


def waiver_targets(
    rosters: DataFrame, projections: DataFrame, count: int = WAIVER_TARGETS
) -> DataFrame:
    """Return the top projected free agents per league, week and starting position.

    To avoid a cross join of leagues and players, each week's projections are ranked once. Each
    league looks up the ranks of its rostered players, and the best remaining ranks are its targets.
    """
    league_weeks = materialize(
        aggregate_league_week_players(
            filter_to_projected_weeks(rosters, projections)
        ).drop("started")
    )
    max_rostered = league_weeks.selectExpr("coalesce(max(size(rostered)), 0)").first()[
        0
    ]
    rank_keys = ["season", "week", "position"]
    ranked = materialize(
        top_per_group(
            filter_by_values(projections, position=STARTING_POSITIONS).drop("feed_pts"),
            rank_keys,
            [desc("projected_pts"), "player_id"],
            max_rostered + count,
            "place",
        )
    )
    # A single league with a very large roster can make the ranking as large as all projections.
    ranked = (
        broadcast(ranked)
        if ranked.count() <= MAX_BROADCAST_RANKS
        else hint_shuffle_join(ranked)
    )
    rostered = league_weeks.selectExpr(
        *_LEAGUE_WEEK_KEYS, "explode_outer(rostered) AS player_id"
    )
    rostered_rank_exprs = [
        expr(f"collect_list(if(position = '{position}', place, NULL)) AS {position}")
        for position in STARTING_POSITIONS
    ]
    available_ranks_expr = (
        f"slice(array_except(sequence(1, size(taken) + {count}), taken), 1, {count})"
    )
    target_ranks = (
        join_dimension(rostered, ranked, PLAYER_WEEK_KEYS)
        .groupBy(*_LEAGUE_WEEK_KEYS)
        .agg(*rostered_rank_exprs)
        .unpivot(list(_LEAGUE_WEEK_KEYS), list(STARTING_POSITIONS), "position", "taken")
        .selectExpr(
            "league_id",
            *rank_keys,
            f"posexplode({available_ranks_expr}) AS (index, place)",
        )
    )
    return join_dimension(
        target_ranks, ranked, [*rank_keys, "place"], "inner"
    ).selectExpr(
        "league_id",
        "week",
        "position",
        "index + 1 AS target_rank",
        "season",
        "player_id",
        "projected_pts",
    )
