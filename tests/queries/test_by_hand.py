"""Test queries on a small synthetic dataset against hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from tests.queries.conftest import MAX_CONCURRENT_QUERIES
from tests.support.landed import (
    land,
    league,
    line,
    make_roster_row,
    make_adp_snapshot,
    response,
)
from tests.support.runs import QueryRunner


def team(
    roster_id: int, matchup_id: int, points: float, starters: str, bench: str, **extra
) -> dict:
    """Build a matchup entry. Each digit in `starters` and `bench` is a player; 0 is an empty slot."""
    player_ids = [digit if digit == "0" else f"h{digit}" for digit in starters + bench]
    lineup = {"starters": player_ids[: len(starters)], "players": player_ids}
    return {
        "roster_id": roster_id,
        "matchup_id": matchup_id,
        "points": points,
        **lineup,
        **extra,
    }


def make_projection_response(
    seq: int, season: int, week: int, points: dict[int, float]
) -> dict:
    players = {
        n: {
            "playerID": f"f{n}",
            "pos": "qb" if n == 4 else "rb",
            "Rushing": {"rushYds": 10 * pts},
        }
        for n, pts in points.items()
    }
    return response(
        seq, {"body": {"playerProjections": players}}, season=season, week=week
    )


# Points by week      2023 w1   2024 w1  w2  w6   total   projected: 2023 w1   2024 w1  w2
#   h1  RB                  2        10  20   6      36                    1         4   8
#   h2  RB                  8        10   4          14                    3         4   2
#   h3  RB                            2               2                              6
#   h4  QB                  5        15              15                             12
#   h5  LB                            3               3
#   h6  LB                            1               1
#   h7  no position                   7               7
TABLES = {
    "season_rosters": [
        *(
            make_roster_row(n, position)
            for n, position in enumerate(["RB", "RB", "RB", "QB"], 1)
        ),
        make_roster_row(5, "LB", player_name="Player 4"),
        make_roster_row(6, "LB"),
        make_roster_row(7, None),
        make_roster_row(1, "WR", seq=8, player_id="001"),
        make_roster_row(2, seq=9, sleeper_id="h3", player_name=None),
        *(
            make_roster_row(n, "QB" if n == 4 else "RB", seq=10 + n, season=2023)
            for n in (1, 2, 4)
        ),
    ],
    "weekly_stats": [
        line(1, "00-1", None, landed_at=datetime(2024, 10, 1)),
        line(2, "00-1", float("nan")),
        line(3, "00-1", 100, opponent_team="X"),
        line(3, "00-1", 100, opponent_team="X"),
        line(4, "00-1", 200, week=2, opponent_team="Y"),
        line(5, "00-1", 60, week=6, opponent_team="X"),
        line(6, "2", 100, opponent_team="X"),
        line(7, "2", 40, week=2),
        line(8, "3", 20, opponent_team="Y"),
        line(9, "4", 150, opponent_team="Y"),
        *(
            line(5 + n, str(n), yards)
            for n, yards in ((5, 30), (6, 10), (7, 70), (9, 90))
        ),
        line(15, "8", 500, week=19),
        *(
            line(20 + n, str(n), yards, season=2023)
            for n, yards in ((1, 20), (2, 80), (4, 50))
        ),
    ],
    "projection_payloads": [
        make_projection_response(1, 2023, 1, {1: 1, 2: 3}),
        make_projection_response(2, 2024, 1, {1: 4, 2: 4, 3: 6, 4: 12}),
        make_projection_response(3, 2024, 2, {1: 8, 2: 2}),
    ],
    "team_roster_payloads": [
        response(
            n,
            {"body": {"roster": [{"playerID": f"f{n}", "sleeperBotID": f"h{n}"}]}},
            team="X",
        )
        for n in (1, 2, 3, 4)
    ],
    # League A awards double points and starts one RB and one LB. All scores in B and Z are zero.
    "league_payloads": [
        league(
            1,
            "A",
            scoring_settings={"rush_yds": "0.2"},
            total_rosters=2,
            rostersettings={"rb": 1, "lb": 1},
            previous_league_id="Z",
        ),
        league(2, "B", scoring_settings={"sacks": 1}, previous_league_id="A"),
        league(3, "Z", 2023, scoring_settings={}, previous_league_id="Z"),
        league(4, "C", scoring_settings={"rush_yds": 0}, previous_league_id="Z"),
    ],
    "matchup_payloads": [
        response(
            1, [team(1, 1, 9, "20", "1"), team(2, 1, 9, "334", "")], league_id="A"
        ),
        response(
            2,
            [team(1, 1, 5, "2", "", custom_points=8), team(2, 1, 7, "3", "14")],
            league_id="A",
            week=2,
        ),
        response(3, [team(1, 1, 1, "", "2")], league_id="B"),
    ],
    "league_user_payloads": [
        response(
            1, '[{"a.b": 1, "a": {"b": 2, "c": {}}}, {"a": {"b": "3"}}]', league_id="A"
        ),
        response(
            2,
            '[{"a": {"b": 4}, "a.b": 5.5, "tags": [1, 2]}, {"ok": true}]',
            league_id="A",
        ),
        response(3, '[{"a.b": 1, "ok": null, "user_id": 1}]', league_id="B"),
    ],
    "adp_payloads": [
        make_adp_snapshot(
            1, {"Player 1": 9, "Player 2": 3, "Player 4": 7, "Nobody": 0}
        ),
        make_adp_snapshot(2, {"Player 1": 1, "Player 2": "N/A"}),
        make_adp_snapshot(
            3, {"Player 1": 5, "Player 2": 4, "Player 4": 3, "Nobody": 8, None: 9}
        ),
        response(
            4,
            {"overall": [{"name": "Player 4", "position": "qb", "adp": 1}]},
            source="keyed",
        ),
    ],
    "scoring_rules": [
        {"format_name": "double", "stat": "rush_yds", "weight": 0.2},
        {"format_name": "unusable", "stat": "Rush_Yds", "weight": 1.0},
    ],
}

# Maps each query to the columns to compare, followed by all expected rows.
EXPECTED = {
    "lineup_slots": (
        "week roster_id slot_no player_id slot",
        (1, 1, 1, "h2", "RB1"),
        (1, 1, 2, None, None),
        (1, 2, 1, "h3", "RB1"),
        (1, 2, 2, "h3", "RB2"),
        (1, 2, 3, "h4", "QB1"),
        (2, 1, 1, "h2", "RB1"),
        (2, 2, 1, "h3", "RB1"),
    ),
    "best_ball_lineups": (
        "league_id week roster_id best_lineup best_pts missed_pts",
        ("A", 1, 1, ["h1"], 20, 0),
        ("A", 1, 2, ["h3"], 4, -30),
        ("A", 2, 1, ["h2"], 8, 0),
        ("A", 2, 2, ["h1"], 40, 40),
        ("B", 1, 1, ["h2"], 0, 0),
    ),
    "start_sit_advice": (
        "league_id week entry_no player_id projected_pts advice",
        ("A", 1, 1, "h1", 4, "start"),
        ("A", 1, 1, "h2", 4, "sit"),
        ("A", 1, 2, "h4", 12, "sit"),
        ("A", 2, 2, "h1", 8, "start"),
        ("A", 2, 2, "h3", None, "sit"),
        ("B", 1, 1, "h2", 4, "start"),
    ),
    "league_start_sit_advice": (
        "league_id week entry_no player_id projected_pts advice",
        ("A", 1, 1, "h1", 8, "start"),
        ("A", 1, 1, "h2", 8, "sit"),
        ("A", 1, 2, "h4", 24, "sit"),
        ("A", 2, 2, "h1", 16, "start"),
        ("A", 2, 2, "h3", None, "sit"),
    ),
    "waiver_targets": (
        "league_id week position target_rank player_id projected_pts",
        ("B", 1, "QB", 1, "h4", 12),
        ("B", 1, "RB", 1, "h3", 6),
        ("B", 1, "RB", 2, "h1", 4),
    ),
    "player_ownership": (
        "week player_id leagues_rostered leagues_started rostered_share start_share",
        (1, "h1", 1, 0, 0.5, 0),
        (1, "h2", 2, 1, 1, 0.5),
        (1, "h3", 1, 1, 0.5, 1),
        (1, "h4", 1, 1, 0.5, 1),
        (2, "h1", 1, 0, 1, 0),
        (2, "h2", 1, 1, 1, 1),
        (2, "h3", 1, 1, 1, 1),
        (2, "h4", 1, 0, 1, 0),
    ),
    "approx_player_reach": (
        "season player_id leagues teams",
        *((season, "h1", 1, 2) for season in (0, 2024)),
        *((season, "h2", 2, 2) for season in (0, 2024)),
        *((season, player, 1, 1) for season in (0, 2024) for player in ("h3", "h4")),
    ),
    "roster_moves": (
        "week roster_id player_id move other_roster_id",
        (2, 1, "h1", "drop", 2),
        (2, 2, "h1", "add", 1),
    ),
    "roster_move_returns": (
        "roster_id games_after pts_after gain",
        (1, 2, 52, -52),
        (2, 2, 52, 52),
    ),
    "league_standings": (
        "roster_id wins losses ties points_for points_against all_play_wins standing",
        (1, 1, 0, 1, 17, 16, 1, 1),
        (2, 0, 1, 1, 16, 17, 0, 2),
    ),
    "playoff_odds": (
        "week roster_id wins expected_wins playoff_prob",
        (1, 1, 0.5, 1, 1),
        (1, 2, 0.5, 1, 1),
        (2, 1, 1.5, 1.5, 1),
        (2, 2, 0.5, 0.5, 1),
    ),
    "league_rule_sets": (
        "season set_rank rush_yds leagues share",
        (2023, 1, 0, 1, 1),
        (2024, 1, 0, 2, 2 / 3),
        (2024, 2, 0.2, 1, 1 / 3),
    ),
    "league_draft_boards": (
        "league_id board_rank player_id fantasy_pts_season vor tier",
        ("A", 1, "h1", 72, 68, 1),
        ("A", 2, "h2", 28, 24, 1),
        ("A", 3, "h3", 4, 0, 99),
        ("A", 4, "h4", 30, None, 99),
        ("A", 5, "h7", 14, None, None),
    ),
    # Two budgets of 200, less 1 for each of four slots, are split in proportion to VOR (total 96).
    "league_auction_values": (
        "player_id position vor price",
        ("h1", "RB", 68, 281.5),
        ("h2", "RB", 24, 100),
        ("h5", "LB", 4, 17.5),
    ),
    # h6 has no ADP and its value rank is past the last pick. h5 shares the name and ADP of h4.
    "draft_pick_plan": (
        "draft_slot pick_no player_id expected_pick lineup_vor",
        (1, 1, "h5", 2, 72),
        (1, 4, "h1", 5, 72),
        (2, 2, "h5", 2, 72),
        (2, 3, "h1", 5, 72),
    ),
    "league_lineage": (
        "league_id parent_id root_id first_season depth family_size",
        ("A", "Z", "Z", 2023, 1, 3),
        ("B", None, "B", 2024, 0, 1),
        ("C", "Z", "Z", 2023, 1, 3),
        ("Z", None, "Z", 2023, 0, 3),
    ),
    "position_board": (
        "season board_rank player_id vor tier positive_count position_rank coarse_tier",
        (2023, 1, "h4", 0, 99, 0, None, 99),
        (2023, 2, "h2", 6, 1, 1, 1, 1),
        (2023, 3, "h1", 0, 99, 1, None, 99),
        (2024, 1, "h5", None, 99, 0, None, 99),
        (2024, 2, "h6", None, 99, 0, None, 99),
        (2024, 3, "h4", 0, 99, 0, None, 99),
        (2024, 4, "h1", 34, 1, 2, 1, 1),
        (2024, 5, "h2", 12, 1, 2, 2, 1),
        (2024, 6, "h3", 0, 99, 2, None, 99),
        (2024, 7, "h7", None, None, 0, None, None),
    ),
    "vor_by_scoring_format": (
        "format_name season player_id fantasy_pts_season vor vor_shift",
        ("double", 2023, "h1", 4, 0, 0),
        ("double", 2023, "h2", 16, 12, 6),
        ("double", 2023, "h4", 10, 0, 0),
        ("double", 2024, "h1", 72, 68, 34),
        ("double", 2024, "h2", 28, 24, 12),
        ("double", 2024, "h3", 4, 0, 0),
        ("double", 2024, "h4", 30, 0, 0),
        ("double", 2024, "h5", 6, None, None),
        ("double", 2024, "h6", 2, None, None),
        ("double", 2024, "h7", 14, None, None),
    ),
    "weekly_board_by_format": (
        "season week board_rank player_id fantasy_pts vor tier",
        (2023, 1, 1, "f2", 6, 4, 1),
        (2023, 1, 2, "f1", 2, 0, 99),
        (2024, 1, 1, "f3", 12, 4, 1),
        (2024, 1, 2, "f1", 8, 0, 99),
        (2024, 1, 3, "f2", 8, 0, 99),
        (2024, 1, 4, "f4", 24, 0, 99),
        (2024, 2, 1, "f1", 16, 12, 1),
        (2024, 2, 2, "f2", 4, 0, 99),
    ),
    "player_form": (
        "season player_id week previous_pts to_date_pts form_pts streak",
        (2023, "h1", 1, None, 2, 2, 0),
        (2023, "h2", 1, None, 8, 8, 1),
        (2023, "h4", 1, None, 5, 5, 0),
        (2024, "h1", 1, None, 10, 10, 1),
        (2024, "h1", 2, 10, 30, 15, 2),
        (2024, "h1", 6, 20, 36, 6, 0),
        (2024, "h2", 1, None, 10, 10, 1),
        (2024, "h2", 2, 10, 14, 7, 0),
        *(
            (2024, f"h{n}", 1, None, pts, pts, 0)
            for n, pts in enumerate([2, 15, 3, 1, 7], 3)
        ),
    ),
    "player_consistency": (
        "season player_id games floor_pts median_pts ceiling_pts boom_weeks best_ball_vor",
        (2023, "h1", 1, 2, 2, 2, 0, 0),
        (2023, "h2", 1, 8, 8, 8, 1, 6),
        (2023, "h4", 1, 5, 5, 5, 0, 0),
        (2024, "h1", 3, 6.8, 10, 18, 2, 24),
        (2024, "h2", 2, 4.6, 7, 9.4, 1, 8),
        (2024, "h3", 1, 2, 2, 2, 0, 0),
        (2024, "h4", 1, 15, 15, 15, 0, 0),
    ),
    "tier_transitions": (
        "position from_tier to_tier players share mean_pts_change",
        ("QB", 99, 99, 1, 1, 10),
        ("RB", 1, 1, 1, 1, 6),
        ("RB", 99, 1, 1, 1, 34),
    ),
    "points_allowed_by_position": (
        "opponent_team position games pts_allowed pts_per_game ease_rank",
        ("X", "RB", 2, 26, 13, 1),
        ("Y", "QB", 1, 15, 15, 1),
        ("Y", "RB", 2, 22, 11, 2),
    ),
    "rest_of_season_board": (
        "season from_week player_id weeks_left remaining_pts vor tier",
        (2023, 1, "h2", 1, 3, 2, 1),
        (2024, 1, "h1", 2, 12, 6, 1),
        (2024, 2, "h1", 1, 8, 6, 1),
    ),
    # The errors are -1 and -5 in 2023; in 2024 -3 at QB and -6, -6, 4, -12 and -2 at RB.
    "projection_accuracy": (
        "season position pairs bias mae rmse",
        (0, "ALL", 8, -31 / 8, 39 / 8, (271 / 8) ** 0.5),
        (2023, "ALL", 2, -3, 3, 13**0.5),
        (2023, "RB", 2, -3, 3, 13**0.5),
        (2024, "ALL", 6, -25 / 6, 5.5, (245 / 6) ** 0.5),
        (2024, "QB", 1, -3, 3, 3),
        (2024, "RB", 5, -4.4, 6, 47.2**0.5),
    ),
    "calibrate_projections": (
        "week player_id train_pairs slope intercept calibrated_pts",
        (1, "h1", 2, 3, -1, 11),
        (1, "h2", 2, 3, -1, 11),
        (1, "h3", 2, 3, -1, 17),
        (1, "h4", 0, 1, 0, 12),
        (2, "h1", 2, 3, -1, 23),
        (2, "h2", 2, 3, -1, 5),
    ),
    "adp_movement": (
        "full_name quotes first_adp last_adp best_adp rise rise_rank",
        ("Player 1", 3, 9, 5, 1, 4, 1),
        ("Player 2", 2, 3, 4, 3, -1, 3),
        ("Player 4", 2, 7, 3, 3, 4, 1),
    ),
    "adp_match_report": (
        "source entries unnamed unmatched matched ambiguous settled_by_position",
        ("grouped", 5, 1, 1, 2, 1, 0),
        ("keyed", 1, 0, 0, 0, 1, 1),
    ),
    "crosswalk_conflicts": (
        "kind subject variants listings",
        ("namesake", "Player 4", ["h4", "h5"], 2),
        ("position", "h1", ["RB", "WR"], 2),
        ("shared_host_id", "h3", ["2", "3"], 2),
        ("split_player", "2", ["h2", "h3"], 2),
    ),
    "id_overlap": (
        "season stats_ids crosswalk_ids common_ids common_ids_raw",
        (2023, 3, 3, 3, 0),
        (2024, 8, 7, 7, 1),
    ),
    "preview_rows": (
        "season preview row_no id fantasy_pts",
        *((2023, "roster_ids", *row, None) for row in enumerate("124", 1)),
        *((2023, "stats_ids", *row, None) for row in enumerate("124", 1)),
        *((2023, "scored", *row) for row in [(1, "h1", 2), (2, "h2", 8), (3, "h4", 5)]),
        *((2024, "roster_ids", *row, None) for row in enumerate("1234567", 1)),
        *((2024, "stats_ids", *row, None) for row in enumerate("12345679", 1)),
        *(
            (2024, "scored", row_no, f"h{n}", pts)
            for row_no, n, pts in zip(
                range(1, 11), "1112234567", [10, 20, 6, 10, 4, 2, 15, 3, 1, 7]
            )
        ),
    ),
    "stat_revision_audit": (
        "gsis_id week versions changes first_pts last_pts stale_arrivals",
        ("1", 1, 3, 1, 0, 10, 1),
    ),
    "payload_field_census": (
        "path json_type entries payloads first_seq",
        ("a.b", "number", 3, 3, 1),
        ("a.b", "string", 1, 1, 1),
        ("custom_points", "number", 1, 1, 2),
        ("ok", "boolean", 1, 1, 2),
        ("ok", "null", 1, 1, 3),
        ("tags", "array", 1, 1, 2),
        ("user_id", "number", 1, 1, 3),
        *((path, "number", 5, 3, 1) for path in ("roster_id", "matchup_id", "points")),
        *((path, "array", 5, 3, 1) for path in ("starters", "players")),
    ),
    "league_extra_fields": (
        "table_name league_id path stored_type filled total",
        ("team", "A", "a.b", "double", 1, 5.5),
        ("team", "A", "ok", "boolean", 1, 1),
        ("team", "A", "tags", "array", 1, 2),
        ("team", "B", "a.b", "double", 1, 1),
    ),
}


@pytest.fixture(scope="module")
def small_run(request, spark, tmp_path_factory):
    landing_dir = land(tmp_path_factory.mktemp("landing"), **TABLES)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        runner = QueryRunner(spark, "by hand", landing_dir, pool)
        for test in request.session.items:
            if "small_run" in test.fixturenames:
                runner.start(test.callspec.params["query"])
        yield runner


def normalize_rows(rows) -> list[tuple]:
    rounded = (
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
    return sorted(rounded, key=lambda row: [(value is None, value) for value in row])


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(small_run, query):
    columns, *expected = EXPECTED[query]
    result = small_run.result(query).select(columns.split())
    assert normalize_rows(row.values() for row in result.to_pylist()) == normalize_rows(
        expected
    )
