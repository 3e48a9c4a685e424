"""Tests for the Spark physical plans of the highest-volume queries."""

import re

import pytest

from hashmark.operators.valuation import SEASON_TOTALS, build_starter_pool
from hashmark.plans.catalog import discover_queries
from hashmark.plans.datasets import Datasets
from hashmark.sources.leagues import MATCHUP_FEED
from tests.support.frames import get_executed_plan, settings


@pytest.fixture
def data(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield Datasets(spark, str(data_dir / "sf0.001"))


def test_totals_scan_weekly_stats_once_with_column_pruning_and_predicate_pushdown(data):
    (scan,) = [
        line
        for line in get_executed_plan(data.totals).splitlines()
        if "weekly_stats" in line
    ]
    assert "In(week" in scan.partition("PushedFilters:")[2]
    assert not re.search("note|targets|opponent_team|landed_at", scan)


def test_only_points_are_shuffled_when_only_points_are_needed(data):
    shuffled_columns = re.findall(
        r"partial_max_by\((\w+)", get_executed_plan(data.totals)
    )
    assert shuffled_columns == ["fantasy_pts"]


def test_starter_pool_applies_window_group_limit_before_shuffle(data):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        get_executed_plan(build_starter_pool(data.players, SEASON_TOTALS)),
    )


def test_request_filters_are_pushed_down_to_payload_scan(data):
    plan = get_executed_plan(
        MATCHUP_FEED.newest(data.screened(MATCHUP_FEED, league_id=["7"], week=[3]))
    )
    assert "EqualTo(league_id,7)" in plan and "EqualTo(week,3)" in plan


def test_payloads_are_validated_once_and_deduplicated_before_shuffle(data):
    plan = get_executed_plan(MATCHUP_FEED.newest(data.screened(MATCHUP_FEED)))
    assert (
        plan.count("from_json(ArrayType(VariantType") == 1
        and "partial_max_by(content" in plan
    )


def test_payloads_are_shuffled_once_when_leagues_cannot_be_broadcast(data):
    with settings(data.landing.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(data.rosters)
    # One shuffle selects the latest payloads; the other co-partitions the leagues for the join.
    assert plan.count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(
    "name", ["lineup_points", "weekly_vor", "projections_rescored", "adp_movement"]
)
def test_core_queries_avoid_python_udfs_cross_joins_and_single_partitions(data, name):
    plan = get_executed_plan(
        discover_queries()[name](data.landing.spark, data.landing.root)
    )
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
