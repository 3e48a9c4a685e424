"""Brute-force reference implementations for validating the distributed models."""

from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest

from hashmark.rules import HALF_PPR


def check_adjusted_ratings(ratings: pd.DataFrame, games: pd.DataFrame) -> None:
    """Assert that the ratings match a dense solution of the ridge normal equations."""
    expected, counts = {}, {}
    for group, rows in games.groupby(["season", "position"]):
        features = rows[["player_id", "opponent_team"]]
        design = pd.get_dummies(
            features, prefix=["player", "opponent"], prefix_sep=":", dtype=float
        )
        matrix = design.to_numpy()
        mean = rows.fantasy_pts.mean()
        normal_matrix = matrix.T @ matrix + 4 * np.eye(matrix.shape[1])
        effects = np.linalg.solve(normal_matrix, matrix.T @ (rows.fantasy_pts - mean))
        for name, effect in zip(design.columns, effects):
            expected[*group, name], counts[*group, name] = (
                mean + effect,
                design[name].sum(),
            )
    keys = [(r.season, r.position, f"{r.kind}:{r.id}") for r in ratings.itertuples()]
    assert len(keys) == len(expected)
    assert dict(zip(keys, ratings.rating)) == pytest.approx(expected, abs=1e-8)
    assert dict(zip(keys, ratings.observations)) == counts


def check_value_curve(curve: pd.DataFrame, drafted: pd.DataFrame) -> None:
    """Assert that the curve matches the min-max formula for isotonic regression."""
    vor_by_pick = (
        drafted.assign(pick_no=np.ceil(drafted.pick))
        .groupby(["position", "pick_no"])
        .vor
    )
    pick_stats = vor_by_pick.agg(["size", "sum"])
    assert len(curve) == len(pick_stats)
    for position, rows in pick_stats.groupby("position"):
        cum_count, cum_vor = (
            np.concatenate([[0], rows[name].cumsum()]) for name in ("size", "sum")
        )
        expected = [
            (
                (cum_vor[i + 1 :] - cum_vor[: i + 1, None])
                / (cum_count[i + 1 :] - cum_count[: i + 1, None])
            )
            .max(axis=1)
            .min()
            for i in range(len(rows))
        ]
        fitted = curve[curve.position == position].sort_values("pick_no")
        assert list(fitted.players) == list(rows["size"])
        assert list(fitted.mean_vor) == pytest.approx(list(rows["sum"] / rows["size"]))
        assert list(fitted.expected_vor) == pytest.approx(expected, abs=1e-8)


def compute_min_tier_cost(points: np.ndarray, num_tiers: int) -> float:
    """Return the minimum within-tier sum of squares over all splits of the sorted points."""
    points = np.sort(points)
    sums, squares = (
        np.concatenate([[0], np.cumsum(values)]) for values in (points, points**2)
    )
    sizes = np.arange(len(sums)) - np.arange(len(sums))[:, None]
    segment_costs = (
        squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(sizes, 1)
    )
    segment_costs[sizes < 0] = np.inf
    min_costs = segment_costs[0]
    for _ in range(num_tiers - 1):
        min_costs = (min_costs[:, None] + segment_costs).min(axis=0)
    return min_costs[-1]


def check_natural_tiers(tiers: pd.DataFrame) -> None:
    """Assert that tiers are contiguous, have correct means and have near-optimal cost."""
    for _, rows in tiers.groupby(["season", "position"]):
        points = rows.fantasy_pts_season.astype(float)
        by_tier = points.groupby(rows.natural_tier)
        assert list(by_tier.groups) == list(range(1, min(5, points.nunique()) + 1))
        assert (by_tier.min().to_numpy()[:-1] > by_tier.max().to_numpy()[1:]).all()
        assert list(rows.tier_mean) == pytest.approx(
            list(by_tier.transform("mean")), abs=1e-9
        )
        excess_cost = ((points - rows.tier_mean) ** 2).sum() - compute_min_tier_cost(
            points.to_numpy(), 5
        )
        assert excess_cost <= 0.016 * ((points - points.mean()) ** 2).sum() + 1e-6


def build_player_profiles(
    box_scores: pd.DataFrame, player_values: pd.DataFrame
) -> pd.DataFrame:
    """Return player-seasons with a non-null VOR, adding a vector of points per game by stat."""
    stats = (
        box_scores[list(HALF_PPR)]
        .fillna(0)
        .groupby([box_scores.season, box_scores.player_id])
        .mean()
    )
    profiles = pd.Series(
        list(stats.to_numpy() * list(HALF_PPR.values())), stats.index, name="profile"
    )
    return player_values[player_values.vor.notna()].join(
        profiles, on=["season", "player_id"]
    )


def check_comps(comps: pd.DataFrame, profiles: pd.DataFrame) -> None:
    """Assert that each player-season has its exact five nearest neighbours and their distances."""
    comps_by_key = dict(
        list(comps.sort_values("comp_rank").groupby(["season", "player_id"]))
    )
    for _, peers in profiles.groupby("position"):
        vectors = np.stack(peers.profile)
        index_by_key = {
            key: index for index, key in enumerate(zip(peers.season, peers.player_id))
        }
        for (season, player_id), index in index_by_key.items():
            distances = np.linalg.norm(vectors - vectors[index], axis=1)
            nearest = np.sort(distances[peers.player_id != player_id])[:5]
            rows = comps_by_key.pop((season, player_id), comps[:0])
            comp_indices = [
                index_by_key[key] for key in zip(rows.comp_season, rows.comp_player_id)
            ]
            assert list(rows.comp_rank) == list(range(1, len(nearest) + 1))
            assert len(set(comp_indices)) == len(comp_indices) and player_id not in set(
                rows.comp_player_id
            )
            assert np.allclose(rows.distance, nearest, rtol=0, atol=1e-7)
            assert np.allclose(
                rows.distance, distances[comp_indices], rtol=0, atol=1e-9
            )
    assert not comps_by_key


def compute_playoff_odds(
    matchup_rows: list[tuple], week: int, ratings: dict
) -> dict[int, np.ndarray]:
    """Return each team's expected wins and top-six probability over all remaining game outcomes.

    ``matchup_rows`` holds (week, matchup, team, score) tuples, with each game's two rows adjacent.
    """
    wins = Counter()
    points = Counter()
    remaining_games = []
    for (game_week, _, a, score_a), (_, _, b, score_b) in zip(
        matchup_rows[::2], matchup_rows[1::2]
    ):
        if game_week <= week:
            result = (np.sign(score_a - score_b) + 1) / 2
            wins.update({a: result, b: 1 - result})
            points.update({a: score_a, b: score_b})
        else:
            probability = 1 / (1 + 10 ** ((ratings[week, b] - ratings[week, a]) / 400))
            remaining_games.append([(a, probability), (b, 1 - probability)])
    totals = defaultdict(lambda: np.zeros(2))
    for outcome in product(*remaining_games):
        final_wins = wins + Counter(winner for winner, _ in outcome)
        probability = np.prod([probability for _, probability in outcome])
        for rank, team in enumerate(
            sorted(wins, key=lambda t: (-final_wins[t], -points[t], t))
        ):
            totals[team] += probability * np.array([final_wins[team], rank < 6])
    return totals


def find_best_trades(roster_spots: pd.DataFrame) -> dict[int, tuple]:
    """Find each team's best trade in one league-week by rebuilding both lineups for every swap."""
    players = {
        spot.player_id: spot
        for spot in roster_spots.fillna({"openings": 0}).itertuples()
    }
    rosters = {
        roster_id: set(rows.player_id)
        for roster_id, rows in roster_spots.groupby("roster_id")
    }

    def score_lineup(player_ids: set[str]) -> float:
        total, position_counts = 0.0, Counter()
        for player in sorted(
            (players[player_id] for player_id in player_ids),
            key=lambda spot: -spot.worth,
        ):
            position_counts[player.position] += 1
            total += player.worth * (
                position_counts[player.position] <= player.openings
            )
        return total

    baseline = {team: score_lineup(ids) for team, ids in rosters.items()}
    offers = defaultdict(list)
    for team, partner in permutations(rosters, 2):
        for sent, received in product(
            rosters[team] - rosters[partner], rosters[partner] - rosters[team]
        ):
            if (
                gain := round(
                    score_lineup(rosters[team] ^ {sent, received}) - baseline[team], 6
                )
            ) > 0:
                if (
                    partner_gain := round(
                        score_lineup(rosters[partner] ^ {sent, received})
                        - baseline[partner],
                        6,
                    )
                ) > 0:
                    offers[team].append((partner, sent, received, gain, partner_gain))
    return {
        team: min(team_offers, key=lambda o: (-o[3], -o[4], o[:3]))
        for team, team_offers in offers.items()
    }
