"""Standings and live scores for fantasy matchups.

The rows of a league-week come from one payload, so a league's rows fit in one task. Its polled
updates may not, so they are range-partitioned into slices.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.points import DECIMALS
from hashmark.operators.ordering import add_running_aggregates, range_partition_groups

MATCHUP_KEYS = ("league_id", "week", "matchup_id")


def games(
    entries: DataFrame, by: Sequence[str] = ("season",), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid game: exactly two distinct teams that both have a score.

    The sides ``a`` and ``b`` are structs of ``roster_id``, ``score`` and the ``keep`` columns;
    ``a`` has the lower roster ID. A commissioner's custom points override the host's.
    """
    side_fields = ", ".join(
        ["roster_id", "coalesce(custom_points, points) AS score", *keep]
    )
    return (
        entries.filter("matchup_id IS NOT NULL")
        .selectExpr(*MATCHUP_KEYS, *by, f"struct({side_fields}) AS side")
        .groupBy(*MATCHUP_KEYS, *by)
        .agg(expr("count(*) AS sides"), expr("min(side) AS a"), expr("max(side) AS b"))
        .filter("sides = 2 AND a.roster_id < b.roster_id")
        .filter("a.score IS NOT NULL AND b.score IS NOT NULL")
        .drop("sides")
    )


def compute_standings(game_results: DataFrame) -> DataFrame:
    """Compute each team's record and rank in its league.

    ``all_play_wins`` counts the teams it outscored each week, regardless of its scheduled opponent.
    """
    unpivot_expr = (
        "stack(2, a.roster_id, a.score, b.score, b.roster_id, b.score, a.score)"
    )
    team_scores = (
        game_results.repartition("league_id")
        .selectExpr(
            "league_id",
            "season",
            "week",
            f"{unpivot_expr} AS (roster_id, score, conceded)",
        )
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY league_id, week ORDER BY score) - 1 AS outscored",
        )
    )
    team_records = team_scores.groupBy("league_id", "roster_id", "season").agg(
        expr("int(count_if(score > conceded)) AS wins"),
        expr("int(count_if(score < conceded)) AS losses"),
        expr("int(count_if(score = conceded)) AS ties"),
        expr(f"round(sum(score), {DECIMALS}) AS points_for"),
        expr(f"round(sum(conceded), {DECIMALS}) AS points_against"),
        expr("int(sum(outscored)) AS all_play_wins"),
    )
    rank_window = "PARTITION BY league_id ORDER BY 2 * wins + ties DESC, points_for DESC, roster_id"
    return team_records.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS standing"
    )


def build_score_updates(polled_entries: DataFrame) -> DataFrame:
    """Return both scores and the ``leader`` (null if tied) per matchup and polled payload."""
    return games(polled_entries, by=["seq"]).selectExpr(
        *MATCHUP_KEYS,
        "seq",
        "CASE WHEN a.score > b.score THEN a.roster_id WHEN a.score < b.score THEN b.roster_id END"
        " AS leader",
        "greatest(a.score, b.score) AS high_score",
        "least(a.score, b.score) AS low_score",
    )


def scoreboard(updates: DataFrame) -> DataFrame:
    """Return each matchup's latest score and number of lead changes."""
    last_lead = ("max", "if(leader IS NULL, NULL, struct(seq, leader))")
    sliced = range_partition_groups(updates, MATCHUP_KEYS, ["seq"])
    return (
        add_running_aggregates(
            sliced, MATCHUP_KEYS, "seq", before={"last_lead": last_lead}
        )
        .groupBy(*MATCHUP_KEYS)
        .agg(
            expr("count(*) AS updates"),
            expr("max(seq) AS last_seq"),
            expr("max_by(leader, seq) AS leader"),
            expr("max_by(high_score, seq) AS high_score"),
            expr("max_by(low_score, seq) AS low_score"),
            expr("count_if(leader != last_lead.leader) AS lead_changes"),
        )
    )
