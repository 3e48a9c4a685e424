"""Snake draft plans that maximize the starting line-up value for each draft slot.

Other managers are assumed to follow the market: a player is available up to and including their
``expected_pick``. That is the consensus ADP or, for a player with no ADP, the value rank in a
default league. A draft has one round per starter, across all of the league's starting positions.

Players are valued by that season's final points under the league's own scoring rules, so plans are
retrospective: they show the best line-up each slot could have drafted.

Among players with the same last available pick, only the top few can matter. Each format is
therefore solved exactly from a shortlist in one task, and leagues of that format share the plan.
"""

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last, expr

from hashmark.functions.points import DECIMALS, season_points, weighted_points
from hashmark.models.flows import solve_max_profit_flow
from hashmark.operators.league_values import (
    STARTING_SLOTS_SQL,
    expand_to_leagues,
    build_format_positions,
    assign_league_formats,
    value_formats,
)
from hashmark.operators.market import compute_consensus_adp
from hashmark.operators.picking import top_per_group
from hashmark.operators.shortlists import build_shortlists
from hashmark.operators.valuation import SEASON_TOTALS, value_over_replacement
from hashmark.rules import HALF_PPR
from hashmark.scratch import materialize

_PLAYER_COLUMNS = [
    "format",
    "season",
    "player_id",
    "position",
    "adp",
    "expected_pick",
    "fantasy_pts_season",
    "vor",
]
_PLAN_SCHEMA = (
    "format binary, season smallint, draft_slot int, draft_round int, pick_no int, "
    "player_id string, position string, adp double, expected_pick double, "
    "fantasy_pts_season float, vor double, lineup_vor double"
)


def _select_best_picks(
    position_codes: np.ndarray,
    vor: np.ndarray,
    rounds_available: np.ndarray,
    quotas: list[int],
) -> list[int]:
    """Return the indices of the players to draft, in pick order.

    Players must be sorted by descending value within each position. Each is available for the
    first ``rounds_available`` rounds.

    This is a max-profit flow from line-up slots to rounds. Each player is a unit-capacity arc from
    their position to their last available round, from which flow can move to any earlier round.
    """
    rounds, candidates = range(sum(quotas)), set()
    for position, quota in enumerate(quotas):
        for draft_round in rounds:
            candidates.update(
                np.flatnonzero(
                    (position_codes == position) & (rounds_available > draft_round)
                )[:quota]
            )
    # Earliest deadline first: draft players in the order they become unavailable.
    players = sorted(candidates, key=lambda player: (rounds_available[player], player))
    arcs = [
        (
            f"at {position_codes[p]}",
            int(rounds_available[p]) - 1,
            1,
            round(vor[p] * 10**DECIMALS),
        )
        for p in players
    ]
    arcs += [
        ("line-up", f"at {position}", quota, 0) for position, quota in enumerate(quotas)
    ]
    arcs += [
        (draft_round, draft_round - 1, len(rounds), 0) for draft_round in rounds[1:]
    ]
    arcs += [(draft_round, "picked", 1, 0) for draft_round in rounds]
    return list(compress(players, solve_max_profit_flow(arcs, "line-up", "picked")))


def _plan_draft_for_format(players: pd.DataFrame) -> pd.DataFrame:
    players = players.sort_values(
        ["position", "vor", "player_id"], ascending=[True, False, True]
    )
    num_teams = int(players.teams.iloc[0])
    position_codes = pd.factorize(players.position)[0]
    quotas = players.groupby(position_codes).starters.first().tolist()
    vor = players.vor.to_numpy()
    last_pick = players.last_pick.to_numpy()
    rounds = np.arange(sum(quotas))

    player_indices, picks = [], []
    for slot in range(1, num_teams + 1):
        pick_nos = rounds * num_teams + np.where(
            rounds % 2 == 0, slot, num_teams + 1 - slot
        )
        rounds_available = np.searchsorted(pick_nos, last_pick, side="right")
        drafted = _select_best_picks(position_codes, vor, rounds_available, quotas)
        player_indices += drafted
        picks += [
            (slot, round_idx + 1, pick_nos[round_idx], vor[drafted].sum())
            for round_idx in range(len(drafted))
        ]
    plan = pd.DataFrame(
        picks, columns=["draft_slot", "draft_round", "pick_no", "lineup_vor"]
    )
    return plan.join(
        players.iloc[player_indices][_PLAYER_COLUMNS].reset_index(drop=True)
    )


def _with_last_pick(players: DataFrame, adp: DataFrame, max_picks: int) -> DataFrame:
    """Add ``adp``, ``expected_pick`` and the ``last_pick`` at which the player is available.

    A player with no ADP who ranks beyond ``max_picks`` has no expected pick and is always available.
    """
    join_keys = ["player_id", "season"]
    consensus_adp = compute_consensus_adp(adp).selectExpr(
        *join_keys, f"round(adp_mean, {DECIMALS}) AS adp"
    )
    scored = players.withColumn(
        "fantasy_pts_season", season_points(weighted_points(HALF_PPR))
    )
    valued = value_over_replacement(scored, SEASON_TOTALS)
    order_by = [desc_nulls_last("vor"), desc("fantasy_pts_season"), "player_id"]
    ranks = top_per_group(valued, ["season"], order_by, max_picks, "value_rank").select(
        *join_keys, "value_rank"
    )
    return (
        players.join(consensus_adp, join_keys, "left")
        .join(ranks, join_keys, "left")
        .selectExpr(
            "* EXCEPT (value_rank)",
            "coalesce(adp, value_rank) AS expected_pick",
            f"greatest(least(floor(expected_pick), {max_picks}), 1) AS last_pick",
        )
    )


def build_draft_plans(
    leagues: DataFrame, stat_sums: DataFrame, adp: DataFrame
) -> DataFrame:
    """Return the player to draft for each league, draft slot and round.

    ``lineup_vor`` is the total value over replacement of the slot's picks.
    """
    formats = assign_league_formats(leagues.where("teams > 0"))
    max_picks = formats.selectExpr(f"greatest(max({STARTING_SLOTS_SQL}), 1)").first()[0]
    players = materialize(_with_last_pick(stat_sums, adp, max_picks))
    positions = build_format_positions(formats, players).where("starters > 0")
    position_leaders = value_formats(positions, players).where("pool_rank = 1")
    replacement_levels = position_leaders.select(
        "format", "position", "replacement_pts"
    )

    # Prune a player if enough better players at the position stay available at least as long.
    cutoff_sql = """max(if(pool_rank = starters, fantasy_pts_season, NULL))
        OVER (PARTITION BY format, position ORDER BY last_pick DESC)"""
    candidates = (
        build_shortlists(
            positions.selectExpr("*", "starters AS depth"),
            players,
            strata=("last_pick",),
        )
        .withColumn("bar", expr(cutoff_sql))
        .where("bar IS NULL OR fantasy_pts_season >= bar")
        .join(replacement_levels, ["format", "position"])
        .withColumn("vor", expr("double(fantasy_pts_season) - replacement_pts"))
        .select(*_PLAYER_COLUMNS, "teams", "starters", "last_pick")
    )
    plans = candidates.groupBy("format").applyInPandas(
        _plan_draft_for_format, _PLAN_SCHEMA
    )
    return expand_to_leagues(formats.select("league_id", "format"), plans)
