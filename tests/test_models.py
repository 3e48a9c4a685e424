"""Tests for model correctness on groups too large for one task, and for data leakage."""

import random
import subprocess
import sys
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import col, expr

from hashmark.models import draft_plan, elo, schedule, trades
from hashmark.models.comps import find_player_comps
from hashmark.models.draft_plan import build_draft_plans
from hashmark.models.forecasts import forecast_weekly_points, predict_top_finish
from hashmark.models.regression import fit_linear, fit_logistic
from hashmark.models.schedule import compute_adjusted_ratings
from hashmark.models.tiers import assign_natural_tiers
from hashmark.models.value_curve import fit_value_curve
from hashmark.operators.matchups import games
from hashmark.rules import STATS
from tests.support import brute_force
from tests.support.frames import collect_sorted_rows

STAT_COLUMNS = ", ".join(f"{stat} double" for stat in STATS)
STAT_SUMS_SCHEMA = f"season smallint, player_id string, position string, {STAT_COLUMNS}"
LEAGUES_SCHEMA = (
    f"league_id string, season smallint, weights struct<{STAT_COLUMNS}>, teams int, "
    "lineup map<string, int>"
)
TOTALS_SCHEMA = (
    "season smallint, player_id string, position string, fantasy_pts_season float"
)


@pytest.fixture
def draw():
    return random.Random(11)


def test_executor_functions_unpickle_without_hashmark_installed(tmp_path):
    serialized = cloudpickle.dumps(
        [
            elo._compute_league_ratings,
            draft_plan._plan_draft_for_format,
            schedule._solve_club_effects,
            trades._search_trades,
        ]
    )
    script = "import pickle, sys; sys.modules['hashmark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_ratings_handle_repeated_games_and_disconnected_schedules(frame, draw):
    rows = [
        (2024, "QB", f"p{n % 9}", f"c{draw.randrange(3)}", draw.uniform(0, 30))
        for n in range(60)
    ]
    disconnected_rows = [
        (2024, "QB", "alone", "island", 50.0),
        (2024, "TE", "only", "c0", 7.0),
    ]
    constant_rows = [(2023, "RB", f"p{n}", f"c{n % 2}", 5.0) for n in range(6)]
    key_schema = (
        "season smallint, position string, player_id string, opponent_team string"
    )
    player_games = frame(
        f"{key_schema}, fantasy_pts double", *rows, *disconnected_rows, *constant_rows
    )
    ratings = compute_adjusted_ratings(player_games)
    brute_force.check_adjusted_ratings(ratings.toPandas(), player_games.toPandas())


def test_chunked_value_curve_matches_brute_force(frame, draw):
    noisy = [
        ("RB", pick / 2, 30 - pick / 3 + draw.gauss(0, 9)) for pick in range(1, 90)
    ]
    decreasing = [("QB", float(pick), -float(pick)) for pick in range(1, 30)]
    increasing = [("TE", float(pick), float(pick)) for pick in range(1, 30)]
    drafted = frame(
        "position string, pick double, vor double", *noisy, *decreasing, *increasing
    )
    brute_force.check_value_curve(
        fit_value_curve(drafted, pools_per_task=12).toPandas(), drafted.toPandas()
    )


def test_comps_are_exact_with_many_cells_and_duplicate_profiles(frame, draw):
    def make_profile() -> list[float]:
        return (
            [0.0] * 9
            if draw.random() < 0.4
            else [float(draw.randrange(6)) for _ in range(9)]
        )

    rows = [
        (season, f"p{n}", "RB", make_profile())
        for season in (2023, 2024)
        for n in range(110)
    ]
    small_group = [
        (2024, "a", "TE", make_profile()),
        (2023, "a", "TE", make_profile()),
        (2024, "b", "TE", make_profile()),
    ]
    singleton_group = [(2024, "c", "QB", make_profile())]
    schema = "season smallint, player_id string, position string, profile array<double>"
    profiles = frame(schema, *rows, *small_group, *singleton_group)
    brute_force.check_comps(
        find_player_comps(profiles, cell_size=12).toPandas(), profiles.toPandas()
    )


def test_natural_tiers_handle_outliers_ties_and_small_groups(frame):
    groups = {
        "QB": [1e6, 1, 2, 3, 4, 5, 5],
        "RB": [7, 7, 7],
        "WR": [1, 2, 2],
        "TE": [-3],
    }
    rows = [
        (2024, f"{pos}{n}", pos, float(pts))
        for pos in groups
        for n, pts in enumerate(groups[pos])
    ]
    tiers = assign_natural_tiers(
        frame(TOTALS_SCHEMA, *rows, (2024, "k", "K", 1.0))
    ).toPandas()
    assert len(tiers) == len(rows)
    brute_force.check_natural_tiers(tiers)


def test_forecasts_have_no_leakage_from_current_or_future_weeks(frame, draw):
    game_keys = product((2023, 2024), "abcdefgh", ["RB"], range(1, 6))
    key_schema = "season smallint, player_id string, position string, week tinyint"
    weekly_stats = frame(
        f"{key_schema}, fantasy_pts double, {STAT_COLUMNS}",
        *[
            (*game_key, *[draw.uniform(0, 30) for _ in range(10)])
            for game_key in game_keys
        ],
    )
    factor = expr("if(season = 2024 AND week >= 3, 5, 1)")
    perturbed = weekly_stats.withColumns(
        {name: col(name) * factor for name in ("fantasy_pts", *STATS)}
    )
    before, after = (
        collect_sorted_rows(
            forecast_weekly_points(df), "week", "player_id", "predicted_pts"
        )
        for df in (weekly_stats, perturbed)
    )
    assert before[:24] == after[:24] and before[24:] != after[24:]


def test_top_finish_predictions_have_no_leakage_from_latest_season(frame, draw):
    rows = [
        (s, f"p{n}", "WR", n + draw.uniform(0, 9), 10)
        for s in range(2021, 2025)
        for n in range(20)
    ]
    seasons = frame(f"{TOTALS_SCHEMA}, games long", *rows)
    perturbed_points = expr("fantasy_pts_season * if(season = 2024, -1, 1)")
    before, after = (
        predict_top_finish(df)
        for df in (seasons, seasons.withColumn("fantasy_pts_season", perturbed_points))
    )
    assert collect_sorted_rows(before.drop("label")) == collect_sorted_rows(
        after.drop("label")
    )
    assert collect_sorted_rows(before) != collect_sorted_rows(after)


def test_regressions_handle_empty_input_and_constant_feature(frame):
    empty_df = frame("x double, y int")
    single_row_df = frame("x double, y int", (2.0, 1))
    for fit in (fit_linear, fit_logistic):
        assert fit(empty_df, ["x"], "y", 1.0).tolist() == [0]
    assert fit_linear(single_row_df, ["x"], "y", 1.0).tolist() == [0.4]
    assert fit_logistic(single_row_df, ["x"], "y", 1.0).tolist() == [
        pytest.approx(0.5212984, abs=1e-6)
    ]


def test_draft_plans_match_exhaustive_search(frame, draw):
    lineup, teams = {"QB": 1, "RB": 2}, 3
    position = {f"p{n}": "QB" if n % 3 == 0 else "RB" for n in range(14)}
    points = {player: float(draw.randrange(100)) for player in position}
    adp = {
        player: rank for rank, player in enumerate(draw.sample(list(position), 14), 1)
    }
    weights = dict.fromkeys(STATS, 0.0) | {STATS[0]: 1.0}
    adp_rows = [(2024, player, float(rank)) for player, rank in adp.items()]
    plans = build_draft_plans(
        frame(LEAGUES_SCHEMA, ("league", 2024, weights, teams, lineup)),
        frame(
            STAT_SUMS_SCHEMA,
            *[(2024, p, position[p], points[p], *[0.0] * 8) for p in position],
        ),
        frame("season smallint, player_id string, adp double", *adp_rows),
    ).toPandas()

    for slot, picks in {1: (1, 6, 7), 2: (2, 5, 8), 3: (3, 4, 9)}.items():
        valid_sequences = [
            sequence
            for sequence in permutations(position, 3)
            if Counter(position[player] for player in sequence) == lineup
            and all(adp[player] >= pick for player, pick in zip(sequence, picks))
        ]
        planned = tuple(
            plans[plans.draft_slot == slot].sort_values("draft_round").player_id
        )
        assert planned in valid_sequences
        assert sum(map(points.get, planned)) == max(
            sum(map(points.get, candidate)) for candidate in valid_sequences
        )


def test_players_without_adp_are_drafted_in_value_order(frame):
    weights = dict.fromkeys(STATS, 1.0)
    plans = build_draft_plans(
        frame(LEAGUES_SCHEMA, ("league", 2024, weights, 3, {"QB": 1})),
        frame(
            STAT_SUMS_SCHEMA,
            *[(2024, f"p{n}", "QB", 100.0 - n, *[0.0] * 8) for n in range(1, 6)],
        ),
        frame("season smallint, player_id string, adp double"),
    )
    assert collect_sorted_rows(plans, "pick_no", "player_id") == [
        (1, "p1"),
        (2, "p2"),
        (3, "p3"),
    ]


def test_draft_plan_fills_lineup_with_many_positions():
    rng, quotas = np.random.default_rng(1), [4] * 12
    position = np.repeat(np.arange(12), 60)
    value = np.tile(np.arange(60.0)[::-1], 12)
    rounds_left = rng.integers(0, 49, len(position))
    picks = draft_plan._select_best_picks(position, value, rounds_left, quotas)
    assert np.bincount(position[picks]).tolist() == quotas
    assert (rounds_left[picks] > np.arange(48)).all()


def test_playoff_odds_match_exhaustive_enumeration(frame, draw):
    matchup_rows = []
    for week in (1, 2, 3, 4):
        order = draw.sample(range(1, 9), 8)
        matchup_rows += [
            (week, n // 2, order[n], float(draw.randrange(3))) for n in range(8)
        ]
    entries = frame(
        "week tinyint, matchup_id int, roster_id int, points double", *matchup_rows
    )
    game_results = games(
        entries.selectExpr("*", "'L' AS league_id", "NULL AS custom_points"), by=[]
    )
    ratings = {
        (week, team): rating_after
        for _, week, team, _, rating_after in collect_sorted_rows(
            elo.compute_power_ratings(game_results)
        )
    }
    odds = collect_sorted_rows(elo.playoff_odds(game_results))
    assert odds == collect_sorted_rows(elo.playoff_odds(game_results.repartition(3)))

    for week in (1, 2, 3, 4):
        expected = brute_force.compute_playoff_odds(matchup_rows, week, ratings)
        for _, _, team, _, expected_wins, probability in (
            row for row in odds if row[1] == week
        ):
            exact_wins, exact_probability = expected[team]
            is_certain = round(exact_probability, 9) in (0, 1)
            assert expected_wins == pytest.approx(exact_wins)
            assert probability == pytest.approx(
                exact_probability, abs=1e-9 if is_certain else 0.03
            )


def test_trades_use_weekly_rosters_and_handle_nulls_and_duplicates(frame):
    rosters = frame(
        "league_id string, season smallint, week tinyint, entry_no int, roster_id int, "
        "players array<string>",
        *[("A", 2024, 1, 1, 1, ["q1", "q2", "q2", None, "0", "unprojected"])] * 2,
        ("A", 2024, 1, 2, 2, ["r1", "r2"]),
        ("A", 2024, 1, 3, 2, ["q1", "q2"]),
        ("A", 2024, 1, 4, None, ["r1", "r2"]),
        ("A", 2024, 1, 5, 3, None),
        ("A", 2024, 2, 1, 3, ["q1", "q2"]),
        ("A", 2024, 2, 2, 2, []),
        ("A", 2024, 2, 3, 1, ["r1", "r2"]),
        *[
            (league, season, week, team, team, players)
            for league, season, week in [
                ("A", 2024, 3),
                ("A", 2024, None),
                ("B", 2023, 1),
                ("B", None, 2),
                (None, 2024, 1),
            ]
            for team, players in [(1, ["q1", "q2"]), (2, ["r1", "r2"])]
        ],
    )
    weights = dict.fromkeys(STATS, 1.0)
    leagues = frame(
        LEAGUES_SCHEMA,
        *[(league_id, 2024, weights, 3, {"QB": 1, "RB": 1}) for league_id in "AB"],
    )
    players = [
        ("q1", "QB", 9.0),
        ("q2", "QB", 7.0),
        ("r1", "RB", 6.0),
        ("r2", "RB", 5.0),
    ]
    projections = frame(
        f"week tinyint, {STAT_SUMS_SCHEMA}",
        *[(week, 2024, *player, *[None] * 8) for week in (2, 3) for player in players],
    )
    assert collect_sorted_rows(
        trades.find_best_trades(rosters, leagues, projections)
    ) == [
        ("A", 1, 1, 2, "q2", "r1", 12, 12),
        ("A", 1, 2, 1, "r2", "q1", 18, 6),
        ("A", 2, 1, 3, "r2", "q1", 9, 3),
        ("A", 2, 3, 1, "q2", "r1", 6, 6),
    ]
    assert trades.find_best_trades(rosters, leagues, projections.limit(0)).isEmpty()
