"""Tests for best-ball lineup edge cases, sorting and partitioning. All leagues are synthetic."""

import re

import pytest

from hashmark.operators import lineups
from hashmark.rules import STATS
from tests.support.frames import get_executed_plan, collect_sorted_rows

STAT_COLUMNS = ", ".join(f"{stat} double" for stat in STATS)


@pytest.fixture
def best_ball(frame):
    """A best-ball lineup factory taking (league, week, entry, roster id, starters, players) rows."""
    points = [
        (1, "q1", 9.0),
        (1, "q2", 4.0),
        (1, "q2", 5.0),
        (1, "r1", -1.0),
        (2, "q2", 3.0),
    ]
    weekly = frame(
        f"season smallint, week tinyint, player_id string, {STAT_COLUMNS}",
        *[
            (2024, *game, *[None] * 8)
            for game in [*points, (1, "unlisted", 20.0), (1, None, 7.0)]
        ],
    )
    crosswalk = frame(
        "seq bigint, season smallint, full_name string, sleeper_id string, position string",
        *[
            (1, 2024, None, *player)
            for player in [("q1", "QB"), ("q2", "QB"), ("r1", "RB")]
        ],
    )

    def build_lineups(*teams):
        rosters = frame(
            "season smallint, league_id string, week tinyint, entry_no int, roster_id int, "
            "starters array<string>, players array<string>",
            *[(2024, *team) for team in teams],
        )
        rules = dict.fromkeys(STATS, 1.0), {"QB": 1, "RB": 2}
        leagues = frame(
            f"league_id string, weights struct<{STAT_COLUMNS}>, lineup map<string, int>",
            *[(league_id, *rules) for league_id in {team[0] for team in teams}],
        )
        return lineups.best_ball_lineups(rosters, leagues, weekly, crosswalk)

    return build_lineups


def test_returns_one_row_per_team_with_nulls_duplicates_and_empty_rosters(best_ball):
    result = best_ball(
        ("A", 1, 1, 1, ["q2", "q2", "0", None], ["r1", "q1", "q2"]),
        ("A", 1, 2, 1, ["unlisted"], None),
        ("A", 1, 3, None, None, None),
        ("A", 1, 4, None, [], ["q1"]),
        ("A", 2, 1, 1, ["q1"], ["q2"]),
        ("A", None, None, 1, ["q1"], []),
        (None, 1, 1, 1, ["q1"], ["q1"]),
    )
    assert collect_sorted_rows(result) == [
        ("A", 1, 1, 1, ["q1", "r1"], 8, -1),
        ("A", 1, 2, 1, [], 0, -20),
        ("A", 1, 3, None, [], 0, 0),
        ("A", 1, 4, None, ["q1"], 9, 9),
        ("A", 2, 1, 1, ["q2"], 3, 3),
        ("A", None, None, 1, ["q1"], 0, 0),
    ]
    assert best_ball().isEmpty()


def test_all_teams_in_large_league_can_roster_same_player(best_ball):
    result = best_ball(*[("A", 1, n, n, ["q1"], ["q1"]) for n in range(100)])
    assert collect_sorted_rows(result) == [
        ("A", 1, n, n, ["q1"], 9, 0) for n in range(100)
    ]


def test_roster_spots_are_sorted_once_by_player_and_once_by_team(best_ball):
    plan = get_executed_plan(best_ball(("A", 1, 1, 1, ["q1"], ["q2"])))
    assert not re.search(r"ObjectHashAggregate\(keys=\[[^\]]*league_id#", plan)
    assert len(re.findall(r"Sort \[league_id#[^\]]*week#", plan)) == 2


def test_partition_count_scales_with_league_count(spark, best_ball, monkeypatch):
    monkeypatch.setattr(lineups, "LEAGUES_PER_TASK", 2)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    result = best_ball(
        *[(f"L{n}", 1, 1, 1, ["q1"], []) for n in range(2 * num_partitions)]
    )
    assert result.rdd.getNumPartitions() == num_partitions
