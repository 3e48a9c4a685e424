"""Find one-for-one trades that strengthen both teams for the rest of the season.

A player's ``worth`` is the sum of their remaining weekly projections under the league's scoring
rules, and a team's strength is the total worth of its best starters. All teams in a league-week
come from one payload, so each league-week is searched in a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_list, sort_array, struct

from hashmark.functions.ids import distinct_player_ids
from hashmark.functions.points import DECIMALS, weighted_points_sql
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.picking import first_per_key
from hashmark.rules import STATS
from hashmark.scratch import materialize

_TEAM_WEEK_KEYS = ["league_id", "week", "roster_id"]
_TRADE_SCHEMA = (
    "league_id string, week tinyint, roster_id int, partner_roster_id int, give_player_id string, "
    "get_player_id string, gain double, partner_gain double"
)
_TRADE_BATCH_SIZE = 1 << 20


def find_best_trades(
    rosters: DataFrame, leagues: DataFrame, projected_stats: DataFrame
) -> DataFrame:
    """Return the best trade per team and week, if any, ranked by ``gain``, then ``partner_gain``.

    Ties are broken by the lowest partner roster id, then the lowest player ids. A team never
    receives a player already on its roster.
    """
    spots = _add_trade_margins(
        _value_rostered_players(rosters, leagues, materialize(projected_stats))
    )
    return spots.groupBy("league_id", "week").applyInArrow(
        _search_trades, _TRADE_SCHEMA
    )


def _get_rostered_players(rosters: DataFrame, leagues: DataFrame) -> DataFrame:
    """Return one row per team and player, with the league's rules and the ``weeks`` on that team.

    ``collect_list`` sorts every row in its task, so weeks are aggregated while each roster is still
    a single row, before exploding by player.
    """
    roster_entries = rosters.filter("roster_id IS NOT NULL").select(
        *_TEAM_WEEK_KEYS, "season", "entry_no", "players"
    )
    weekly_roster = struct("week", distinct_player_ids("players").alias("players"))
    weeks_sql = "filter(rosters, roster -> array_contains(roster.players, id)).week"
    players_sql = f"transform(array_distinct(flatten(rosters.players)), id -> struct(id, {weeks_sql}))"
    return (
        first_per_key(roster_entries, _TEAM_WEEK_KEYS, ["entry_no"])
        .groupBy("league_id", "roster_id", "season")
        .agg(collect_list(weekly_roster).alias("rosters"))
        .selectExpr(
            "* EXCEPT (rosters)", f"inline({players_sql}) AS (player_id, weeks)"
        )
        .join(leagues.select("league_id", "weights", "lineup"), "league_id")
    )


def _value_rostered_players(
    rosters: DataFrame, leagues: DataFrame, projections: DataFrame
) -> DataFrame:
    """Compute ``worth``, ``position`` and ``openings`` for players with remaining projections."""
    # Safe to broadcast: at most one row per season.
    seasons = broadcast(projections.select("season").distinct())
    rostered = _get_rostered_players(
        rosters.join(seasons, "season", "left_semi"), leagues
    )
    player_games = projections.groupBy("player_id", "season").agg(
        sort_array(collect_list(struct("week", "position", *STATS))).alias("games")
    )
    points_sql = f"round({weighted_points_sql('game', 'weights')}, {DECIMALS})"
    scored_sql = f"transform(games, game -> struct(game.week, game.position, {points_sql} AS pts))"
    return (
        join_dimension(
            rostered, hint_shuffle_join(player_games), ["player_id", "season"], "inner"
        )
        .selectExpr("* EXCEPT (season, weights, games)", f"{scored_sql} AS scored")
        .selectExpr("* EXCEPT (weeks)", "explode(weeks) AS week")
        .selectExpr("*", "filter(scored, game -> game.week > week) AS later")
        .filter("size(later) > 0")
        .selectExpr(
            *_TEAM_WEEK_KEYS,
            "player_id",
            "get(array_compact(later.position), 0) AS position",
            "aggregate(later.pts, 0D, (total, pts) -> total + pts) AS worth",
            "coalesce(lineup[position], 0) AS openings",
        )
    )


def _add_trade_margins(spots: DataFrame) -> DataFrame:
    """Add the ``loss`` from trading each player away and the threshold to start at the position.

    An incoming player must exceed ``bar`` if the current player stays, or ``bar_without`` if they
    leave. The threshold is null when a starting slot is open.
    """
    partition_sql = "PARTITION BY league_id, week, roster_id, position"

    def worth_at_rank(rank_sql: str) -> str:
        worth_sql = f"max(if(place = {rank_sql}, worth, NULL)) OVER ({partition_sql})"
        return f"if(openings > 0, {worth_sql}, double('inf'))"

    return (
        spots.repartition("league_id", "week")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_sql} ORDER BY worth DESC, player_id) AS place",
        )
        .selectExpr(
            "*",
            f"{worth_at_rank('openings')} AS bar",
            f"{worth_at_rank('openings + 1L')} AS reserve",
        )
        .selectExpr(
            "* EXCEPT (place, reserve, openings)",
            "if(place <= openings, worth - coalesce(reserve, 0), 0) AS loss",
            "if(place <= openings, reserve, bar) AS bar_without",
        )
    )


class _TradeEvaluator:
    """Evaluate the gain from swapping any two roster spots in one league-week."""

    def __init__(self, spots: pa.Table):
        self.team, self._player, self._position = (
            spots[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
            for name in ("roster_id", "player_id", "position")
        )
        self._worth, self._loss, self._bar_without = (
            spots[name].to_numpy() for name in ("worth", "loss", "bar_without")
        )
        self._bars = np.full((self.team.max() + 1, self._position.max() + 1), np.nan)
        self._bars[self.team, self._position] = spots["bar"].to_numpy()
        # A position with no starting slots has an infinite threshold, even for a team with no
        # players at that position.
        self._bars[:, np.isinf(self._bars).any(axis=0)] = np.inf
        self._holds = np.zeros((len(self._bars), self._player.max() + 1), bool)
        self._holds[self.team, self._player] = True

    def gains(self, give_idx: np.ndarray, get_idx: np.ndarray) -> np.ndarray:
        """Return the giving team's strength change, or 0 if it already has the incoming player."""
        team = self.team[give_idx]
        position = self._position[get_idx]
        worth = self._worth[get_idx]
        same_position = self._position[give_idx] == position
        threshold = np.where(
            same_position, self._bar_without[give_idx], self._bars[team, position]
        )
        added_worth = np.where(
            np.isnan(threshold), worth, np.maximum(worth - threshold, 0)
        )
        return (added_worth - self._loss[give_idx]).round(DECIMALS) * ~self._holds[
            team, self._player[get_idx]
        ]

    def best_offers(self, give_idx: np.ndarray) -> np.ndarray:
        """Return the index of each spot's best trade target, taking the first on ties.

        A spot maps to its own index if no trade benefits both teams.
        """
        all_idx = np.arange(len(self.team))
        gain = self.gains(give_idx[:, None], all_idx)
        partner_gain = self.gains(all_idx, give_idx[:, None])
        gain *= partner_gain > 0
        max_gain = gain.max(axis=1)
        return np.where(
            max_gain > 0,
            (partner_gain * (gain == max_gain[:, None])).argmax(axis=1),
            give_idx,
        )


def _search_trades(spots: pa.Table) -> pa.Table:
    spots = spots.sort_by([("roster_id", "ascending"), ("player_id", "ascending")])
    evaluator = _TradeEvaluator(spots)
    give_idx = np.arange(len(spots))
    batches = np.array_split(
        give_idx, min(len(spots), len(spots) ** 2 // _TRADE_BATCH_SIZE + 1)
    )
    get_idx = np.concatenate([evaluator.best_offers(batch) for batch in batches])
    give_idx, get_idx = give_idx[give_idx != get_idx], get_idx[give_idx != get_idx]

    gain = evaluator.gains(give_idx, get_idx)
    partner_gain = evaluator.gains(get_idx, give_idx)
    sort_order = np.lexsort((give_idx, evaluator.team[get_idx], -partner_gain, -gain))
    best_idx = sort_order[
        np.unique(evaluator.team[give_idx[sort_order]], return_index=True)[1]
    ]
    outgoing = spots.take(give_idx[best_idx])
    incoming = spots.take(get_idx[best_idx])
    return pa.table(
        {
            **{name: outgoing[name] for name in _TEAM_WEEK_KEYS},
            "partner_roster_id": incoming["roster_id"],
            "give_player_id": outgoing["player_id"],
            "get_player_id": incoming["player_id"],
            "gain": gain[best_idx],
            "partner_gain": partner_gain[best_idx],
        }
    )
