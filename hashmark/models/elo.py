"""Elo ratings and Monte Carlo play-off probabilities for fantasy teams.

Each week depends on the previous one, but leagues are independent. A league has at most one
payload's games per week, so it is small enough to process as a single group inside a task.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hashmark.functions.points import DECIMALS

# The initial rating, the maximum change per game, and the rating difference for ten-to-one odds.
INITIAL_RATING = 1500.0
K_FACTOR = 32.0
SCALE = 400.0

# The last regular-season week, and the number of teams that qualify for the play-offs.
LAST_QUALIFYING_WEEK = 14
PLAYOFF_TEAMS = 6

# Enough simulations to keep the standard error of each probability below 0.008.
NUM_SIMULATIONS = 4096
_GAME_BATCH_SIZE = 1 << 20

_TEAM_WEEK_SCHEMA = "league_id string, week tinyint, roster_id int"


class _LeagueSchedule:
    """One league's games. ``a`` and ``b`` hold each game's teams as indices into ``roster_ids``."""

    def __init__(self, games: pa.Table):
        games = games.sort_by([("week", "ascending"), ("matchup_id", "ascending")])
        self.league_id = games["league_id"][0]
        self.weeks = np.array(games["week"])
        rosters = [games["roster_a"], games["roster_b"]]
        self.roster_ids, (self.a, self.b) = np.unique(rosters, return_inverse=True)
        self.scores = np.array([games["score_a"], games["score_b"]])
        self.results = (np.sign(self.scores[0] - self.scores[1]) + 1) / 2

    def per_team(self, values_a: np.ndarray, values_b: np.ndarray) -> np.ndarray:
        """Sum the per-game values of both sides by team."""
        num_teams = len(self.roster_ids)
        return np.bincount(self.a, values_a, num_teams) + np.bincount(
            self.b, values_b, num_teams
        )

    def chances(self, ratings: np.ndarray) -> np.ndarray:
        """Return the Elo expected score (win probability) of side ``a`` in every game."""
        return 1 / (1 + 10 ** ((ratings[self.b] - ratings[self.a]) / SCALE))

    def rated_weeks(self) -> Iterator[tuple[np.integer, np.ndarray, np.ndarray]]:
        """Yield ``(week, ratings_before, ratings_after)`` for each week with a game."""
        ratings = np.full(len(self.roster_ids), INITIAL_RATING)
        for week in np.unique(self.weeks):
            deltas = (
                K_FACTOR * (self.results - self.chances(ratings)) * (self.weeks == week)
            )
            ratings_before = ratings
            ratings = ratings + self.per_team(deltas, -deltas)
            yield week, ratings_before, ratings

    def rows(self, week: np.integer, **columns: np.ndarray) -> pa.Table:
        num_teams = len(self.roster_ids)
        keys = {
            "league_id": pa.repeat(self.league_id, num_teams),
            "week": np.full(num_teams, week),
        }
        return pa.table({**keys, "roster_id": self.roster_ids, **columns})


def compute_power_ratings(played_games: DataFrame) -> DataFrame:
    """Compute each team's Elo rating before and after every week in which it played."""
    return _apply_per_league(
        played_games,
        _compute_league_ratings,
        "rating_before double, rating_after double",
    )


def playoff_odds(played_games: DataFrame) -> DataFrame:
    """Compute each team's ``wins``, ``expected_wins`` and ``playoff_prob`` after each game week.

    Remaining games keep their pairings and are simulated from that week's closing ratings. The top
    six qualify, ranked by wins, then points scored so far, then lowest roster id. The Monte Carlo
    simulation is seeded by league id, so results are reproducible.
    """
    qualifying_games = played_games.filter(f"week <= {LAST_QUALIFYING_WEEK}")
    value_schema = "wins double, expected_wins double, playoff_prob double"
    return _apply_per_league(qualifying_games, _compute_league_odds, value_schema)


def _apply_per_league(
    played_games: DataFrame, func: Callable, value_schema: str
) -> DataFrame:
    side_exprs = [
        f"{side}.{field} AS {name}_{side}"
        for side in "ab"
        for field, name in (("roster_id", "roster"), ("score", "score"))
    ]
    games = played_games.selectExpr("league_id", "week", "matchup_id", *side_exprs)
    return games.groupBy("league_id").applyInArrow(
        func, f"{_TEAM_WEEK_SCHEMA}, {value_schema}"
    )


def _compute_league_ratings(games: pa.Table) -> pa.Table:
    schedule = _LeagueSchedule(games)
    weekly_tables = []
    for week, before, after in schedule.rated_weeks():
        has_game = schedule.per_team(schedule.weeks == week, schedule.weeks == week) > 0
        weekly_tables.append(
            schedule.rows(week, rating_before=before, rating_after=after).filter(
                has_game
            )
        )
    return pa.concat_tables(weekly_tables)


def _compute_league_odds(games: pa.Table) -> pa.Table:
    schedule = _LeagueSchedule(games)
    weekly_tables = []
    rng = np.random.default_rng(zlib.crc32(schedule.league_id.as_py().encode()))
    for week, _, ratings in schedule.rated_weeks():
        is_played = schedule.weeks <= week
        win_probs = schedule.chances(ratings)
        wins = schedule.per_team(
            schedule.results * is_played, (1 - schedule.results) * is_played
        )
        expected_wins = wins + schedule.per_team(
            win_probs * ~is_played, (1 - win_probs) * ~is_played
        )
        points = schedule.per_team(*schedule.scores * is_played).round(DECIMALS)
        # Unique per team and less than half a win, so it only affects the order of tied teams.
        tiebreaker = np.lexsort((-np.arange(len(wins)), points)).argsort() / (
            2 * len(wins)
        )
        remaining_games = (
            schedule.a[~is_played],
            schedule.b[~is_played],
            win_probs[~is_played],
        )
        playoff_probs = _simulate_qualification_rates(
            wins + tiebreaker, *remaining_games, rng
        )
        weekly_tables.append(
            schedule.rows(
                week, wins=wins, expected_wins=expected_wins, playoff_prob=playoff_probs
            )
        )
    return pa.concat_tables(weekly_tables)


def _simulate_qualification_rates(
    wins: np.ndarray,
    team_a: np.ndarray,
    team_b: np.ndarray,
    win_probs: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    num_teams = len(wins)
    playoff_counts = np.zeros(len(wins))
    batch_size = max(1, _GAME_BATCH_SIZE // (len(win_probs) + num_teams))
    for batch_start in range(0, NUM_SIMULATIONS, batch_size):
        num_sims = min(batch_size, NUM_SIMULATIONS - batch_start)
        winners = np.where(
            rng.random((num_sims, len(win_probs))) < win_probs, team_a, team_b
        )
        flat_indices = (winners + num_teams * np.arange(num_sims)[:, None]).ravel()
        final_wins = wins + np.bincount(
            flat_indices, minlength=num_sims * num_teams
        ).reshape(num_sims, num_teams)
        cutoff = np.sort(final_wins)[:, -min(PLAYOFF_TEAMS, num_teams), None]
        playoff_counts += (final_wins >= cutoff).sum(axis=0)
    return playoff_counts / NUM_SIMULATIONS
