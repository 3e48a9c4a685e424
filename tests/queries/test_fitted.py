"""Test queries that have no SQL equivalent against brute-force results or held-out seasons."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force


def about(query: str):
    return pytest.mark.parametrize("query", [query])


def get_sorted_keys(df: pd.DataFrame, *columns: str) -> list[tuple]:
    return sorted(zip(*(df[column] for column in columns)))


def compute_roc_auc(score: pd.Series, label: pd.Series) -> float:
    return (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()


@about("opponent_adjusted_ratings")
def test_adjusted_ratings_match_ridge_regression_solution(run, query):
    brute_force.check_adjusted_ratings(*run.frames(query, "games_against_clubs"))


@about("adp_value_curve")
def test_value_curve_is_optimal_non_increasing_fit(run, query):
    brute_force.check_value_curve(*run.frames(query, "drafted_values"))


@about("learn_natural_tiers")
def test_natural_tiers_are_nearly_optimal(run, query):
    tiers, vor_df = run.frames(query, "season_vor")
    assert get_sorted_keys(tiers, "season", "player_id") == get_sorted_keys(
        vor_df[vor_df.vor.notna()], "season", "player_id"
    )
    brute_force.check_natural_tiers(tiers)


@about("approx_player_comps")
def test_player_comps_match_exact_nearest_neighbors(run, query):
    comps, vor_df = run.frames(query, "season_vor")
    weekly_stats = run.stated("ingest_weekly_stats").to_pandas()
    brute_force.check_comps(
        comps, brute_force.build_player_profiles(weekly_stats, vor_df)
    )


@about("team_power_ratings")
def test_power_ratings_match_weekly_elo_updates(run, query):
    ratings, team_games = run.frames(query, "game_sides")
    elo, expected = defaultdict(lambda: 1500.0), []
    for (league, week), games in team_games.groupby(["league_id", "week"]):
        deltas = defaultdict(float)
        for team in games.itertuples():
            rating_diff = elo[league, team.opponent_id] - elo[league, team.roster_id]
            outcome = (
                0.5
                if team.score == team.conceded
                else float(team.score > team.conceded)
            )
            deltas[team.roster_id] += 32 * (
                outcome - 1 / (1 + 10 ** (rating_diff / 400))
            )
        for roster_id, delta in sorted(deltas.items()):
            previous_rating = elo[league, roster_id]
            elo[league, roster_id] += delta
            expected.append(
                (league, week, roster_id, previous_rating, previous_rating + delta)
            )
    assert get_sorted_keys(ratings, *ratings.columns) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


@about("predict_top_finish")
def test_top_finish_probabilities_generalize_to_held_out_season(run, query):
    predictions, vor_df = run.frames(query, "season_vor")
    vor_df = vor_df[vor_df.vor.notna()]
    grouped_pts = vor_df.groupby(["season", "position"]).fantasy_pts_season
    is_top = 4 * (
        grouped_pts.rank(method="min", ascending=False) - 1
    ) < grouped_pts.transform("size")
    top_finishers = set(get_sorted_keys(vor_df[is_top], "season", "player_id"))
    labels = [
        (season + 1, player) in top_finishers
        for season, player in zip(vor_df.season, vor_df.player_id)
    ]
    vor_df, latest_season = vor_df.assign(label=labels), vor_df.season.max()
    columns = ("season", "player_id", "position", "label")
    assert get_sorted_keys(predictions, *columns) == get_sorted_keys(
        vor_df[vor_df.season == latest_season - 1], *columns
    )
    assert predictions.probability.between(0, 1).all()
    if len(predictions) >= 200:
        joined = predictions.merge(vor_df)
        base_rate = vor_df.label[vor_df.season <= latest_season - 2].mean()
        assert ((joined.probability - joined.label) ** 2).mean() < (
            (base_rate - joined.label) ** 2
        ).mean()
        baseline_auc = compute_roc_auc(joined.fantasy_pts_season, joined.label)
        assert compute_roc_auc(joined.probability, joined.label) >= baseline_auc - 0.05


@about("predict_matchup_winner")
def test_win_probabilities_match_regularized_logistic_regression(run, query):
    predictions, team_games = run.frames(query, "game_sides")
    projections = defaultdict(dict)
    for row in run.stated("projections_rescored").to_pylist():
        projections[row["season"], row["week"]][row["player_id"]] = row["projected_pts"]

    def sum_projected_points(team) -> float:
        starters = set() if team.starters is None else set(team.starters)
        return sum(
            projections[team.season, team.week].get(player, 0) for player in starters
        )

    games = []
    for key, matchup in team_games.sort_values("roster_id").groupby(
        ["league_id", "week", "matchup_id"]
    ):
        a, b = matchup.itertuples()
        if (a.season, a.week) in projections:
            won = None if a.score == b.score else a.score > b.score
            margin = round(sum_projected_points(a) - sum_projected_points(b), 6)
            games.append((a.season, (*key, a.roster_id, b.roster_id), margin, won))
    latest_season = max((season for season, *_ in games), default=0)
    train_rows = [
        (m, won)
        for season, _, m, won in games
        if season < latest_season and won is not None
    ]
    margins, wins = np.array(train_rows, dtype=float).reshape(-1, 2).T

    def predict_proba(beta: float, margin):
        return (1 + np.tanh(beta * margin / 2)) / 2

    low, high = -10.0, 10.0
    for _ in range(70):
        beta = (low + high) / 2
        is_gradient_positive = (
            beta + ((predict_proba(beta, margins) - wins) * margins).sum() > 0
        )
        low, high = (low, beta) if is_gradient_positive else (beta, high)
    expected = [
        pytest.approx((*key, margin, beta, predict_proba(beta, margin), won), abs=1e-8)
        for season, key, margin, won in games
        if season == latest_season
    ]
    assert get_sorted_keys(predictions, *predictions.columns) == expected


@about("draft_pick_plan")
def test_draft_plans_follow_snake_draft_rules_and_use_league_values(run, query):
    plans, values = run.frames(query, "league_values")
    picks = plans.merge(
        values, on=["league_id", "player_id", "position"], suffixes=("", "_stated")
    )
    assert len(picks) == len(plans)
    assert list(picks.vor) == pytest.approx(list(picks.vor_stated))
    assert picks.expected_pick[picks.adp.notna()].equals(picks.adp.dropna())
    assert not (picks.expected_pick.clip(lower=1) < picks.pick_no).any()
    startable = values[values.openings > 0]
    assert set(picks.league_id) == set(startable.league_id)
    for (_, slot), plan in picks.sort_values("draft_round").groupby(
        ["league_id", "draft_slot"]
    ):
        num_teams = plan.teams.iloc[0]
        snake_order = [*range(1, num_teams + 1), *range(num_teams, 0, -1)] * len(plan)
        assert (
            list(plan.pick_no)
            == [n for n, s in enumerate(snake_order, 1) if s == slot][: len(plan)]
        )
        assert plan.player_id.is_unique
        assert (plan.groupby("position").cumcount() < plan.openings).all()
        assert list(plan.lineup_vor) == pytest.approx([plan.vor.sum()] * len(plan))


@about("trade_finder")
def test_trades_match_brute_force_search(run, query):
    trades = run.start(query).result().to_pandas()
    league_weeks = list(
        run.stated("rostered_worth").to_pandas().groupby(["league_id", "week"])
    )
    assert len(trades) or run.kind != "realistic"
    assert set(get_sorted_keys(trades, "league_id", "week")) <= {
        key for key, _ in league_weeks
    }
    # Brute-force search takes a second for a few league-weeks, so check an evenly spaced sample.
    for (league, week), roster_spots in league_weeks[:: len(league_weeks) // 30 + 1]:
        actual = trades[
            (trades.league_id == league) & (trades.week == week)
        ].itertuples(index=False)
        assert {
            row.roster_id: row[3:] for row in actual
        } == brute_force.find_best_trades(roster_spots)
