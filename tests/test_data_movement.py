"""Tests for broadcasts, shuffles and join strategies in physical plans. All payloads are synthetic."""

import re

import pytest

from hashmark.operators.ownership import waiver_targets
from hashmark.plans.catalog import discover_queries
from tests.support.frames import get_executed_plan, collect_sorted_rows, settings
from tests.support.landed import (
    land,
    league,
    line,
    make_roster_row,
    make_projection_page,
    response,
)


@pytest.fixture
def plans_of(spark, landing, monkeypatch):
    """Provide a function that runs a query on a small league and returns its checkpoint and result plans."""
    roster = [{"playerID": f"f{n}", "sleeperBotID": f"h{n}"} for n in (1, 2)]
    teams = [
        {
            "roster_id": n,
            "matchup_id": 1,
            "points": n,
            "starters": [f"h{n}"],
            "players": [f"h{n}"],
        }
        for n in (1, 2)
    ]
    page = make_projection_page({"f1": 3, "f2": 4})
    land(
        landing.root,
        weekly_stats=[line(1, "1", 10), line(2, "2", 20)],
        season_rosters=[make_roster_row(1), make_roster_row(2)],
        team_roster_payloads=[response(1, {"body": {"roster": roster}}, team="AAA")],
        projection_payloads=[response(week, page, week=week) for week in (1, 2)],
        league_payloads=[league(1, "A")],
        matchup_payloads=[response(1, teams, league_id="A")],
    )
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    def capture_plans(name: str, conf_overrides: dict[str, str]) -> str:
        with settings(spark, conf_overrides):
            plans.append(
                get_executed_plan(discover_queries()[name](spark, landing.root))
            )
        return "\n".join(plans)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record_plan)
    return capture_plans


@pytest.mark.parametrize(
    "name",
    [
        "league_start_sit_advice",
        "predict_matchup_winner",
        "projection_accuracy",
        "trade_finder",
        "waiver_targets",
        "projections_rescored",
        "rest_of_season_board",
        "start_sit_advice",
    ],
)
def test_projections_join_player_directory_without_broadcast(plans_of, name):
    plans = plans_of(name, {"spark.sql.autoBroadcastJoinThreshold": "10m"})
    assert set(re.findall(r"(\w+Join) \[tank_id", plans)) == {"SortMergeJoin"}


def test_league_weeks_are_not_broadcast(plans_of):
    plans = plans_of(
        "league_start_sit_advice", {"spark.sql.autoBroadcastJoinThreshold": "10m"}
    )
    assert set(re.findall(r"(\w+Join) \[league_id#\d+, week", plans)) == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize("name", ["best_ball_lineups", "lineup_points"])
def test_league_rules_are_not_shuffled_with_every_roster_spot(plans_of, name):
    plans = plans_of(name, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_inputs = re.findall(r"Exchange hashpartitioning.*\n(.*)", plans)
    inputs_with_rules = [
        node for node in shuffle_inputs if re.search(r"weights#\d+[,\]]", node)
    ]
    assert inputs_with_rules and not any(
        "started#" in node for node in inputs_with_rules
    )


# Disable AQE so that broadcasts depend only on the planner's size estimates, not runtime statistics.
STATIC_PLANNING_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1p",
    "spark.sql.adaptive.enabled": "false",
}


def get_join_strategies(plans: str, join_key: str) -> set[str]:
    return set(re.findall(rf"(\w+Join) \[[^\]]*\b{join_key}#", plans))


def test_starters_join_projections_without_broadcast(plans_of):
    plans = plans_of("predict_matchup_winner", STATIC_PLANNING_CONF)
    assert get_join_strategies(plans, "player_id") == {"SortMergeJoin"}


@pytest.mark.parametrize("name", ["projection_accuracy", "calibrate_projections"])
def test_box_scores_join_ids_and_projections_without_broadcast(plans_of, name):
    plans = plans_of(name, STATIC_PLANNING_CONF)
    assert (
        get_join_strategies(plans, "line_id")
        == get_join_strategies(plans, "player_id")
        == {"SortMergeJoin"}
    )


def test_trade_finder_joins_player_outlooks_without_broadcast(plans_of):
    assert get_join_strategies(
        plans_of("trade_finder", STATIC_PLANNING_CONF), "player_id"
    ) == {"SortMergeJoin"}


def test_trade_finder_aggregates_rosters_before_exploding_by_player(plans_of):
    plans = plans_of("trade_finder", {})
    grouping_keys = re.findall(
        r"ObjectHashAggregate\(keys=\[([^\]]*league_id#[^\]]*)\]", plans
    )
    assert grouping_keys and not any("player_id#" in keys for keys in grouping_keys)


@pytest.mark.parametrize("name", ["start_sit_advice", "league_start_sit_advice"])
def test_roster_spots_join_projections_without_broadcast(plans_of, name):
    assert get_join_strategies(plans_of(name, STATIC_PLANNING_CONF), "player_id") == {
        "SortMergeJoin"
    }


@pytest.mark.parametrize(
    ("held", "join"), [(20, "BroadcastHashJoin"), (12_000, "SortMergeJoin")]
)
def test_free_agent_ranking_is_broadcast_only_when_small(spark, frame, held, join):
    rosters_df = frame(
        "league_id string, season int, week int, starters array<string>, players array<string>",
        ("A", 2024, 1, [], [f"p{n}" for n in range(held)]),
    )
    projections_df = spark.range(12_010).selectExpr(
        "2024 AS season",
        "explode(sequence(1, 18)) AS week",
        "concat('p', id) AS player_id",
        "'QB' AS position",
        "double(-id) AS projected_pts",
    )
    with settings(spark, STATIC_PLANNING_CONF):
        targets_df = waiver_targets(rosters_df, projections_df)
        plan = get_executed_plan(targets_df)
    assert (
        get_join_strategies(plan, "player_id")
        == get_join_strategies(plan, "place")
        == {join}
    )
    assert collect_sorted_rows(targets_df, "target_rank", "player_id") == [
        (n + 1, f"p{held + n}") for n in range(3)
    ]
