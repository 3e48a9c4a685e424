"""Tests for operators that handle data skew by spreading a hot key's rows across tasks."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, desc_nulls_last, expr, row_number

from hashmark.operators import ordering, pairs, quality
from hashmark.operators.graphs import connected_components, find_roots
from hashmark.operators.history import team_history
from hashmark.operators.joins import join_dimension, salted_join
from hashmark.operators.market import compute_round_returns
from hashmark.operators.ordering import (
    SLICE_COLUMN,
    add_running_aggregates,
    add_row_number,
    rank_rows,
    range_partition_groups,
)
from hashmark.operators.pairs import find_top_starter_pairs
from hashmark.operators.picking import first_per_key, latest_per_key, top_per_group
from hashmark.operators.scoring import reduce_seasons
from hashmark.rules import STATS
from tests.support.frames import (
    get_executed_plan,
    collect_sorted_rows,
    settings,
    collect_as_dict,
)


@pytest.fixture
def skewed(frame):
    """A DataFrame with one hot key and one dominant value. Keys and values may be null."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 7 + ["a", "z", None]),
            seq,
            rng.choice([5] * 6 + [1, 2, 8, None]),
        )
        for seq in range(500)
    ]
    return frame("key string, seq long, value int", *rows)


@pytest.fixture(params=["sliced", "whole"])
def either_way(request):
    """Run a test with and without range partitioning of its groups."""
    if request.param == "sliced":
        request.getfixturevalue("many_slices")


def test_large_group_is_range_partitioned_evenly(skewed, many_slices):
    sizes = collect_as_dict(
        range_partition_groups(skewed, ["key"], ["seq"]).groupBy(SLICE_COLUMN).count(),
        SLICE_COLUMN,
        "count",
    )
    assert len(sizes) == 8 and max(sizes.values()) < 100


def test_slice_count_scales_with_rows_with_one_window_task_per_slice(
    skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", 2)
    monkeypatch.setattr(ordering, "ROWS_PER_SLICE", 25)
    partitioned = range_partition_groups(skewed, ["key"], ["seq"])
    result = add_running_aggregates(
        partitioned, ["key"], "seq", before={"highest": ("max", "value")}
    )
    sizes = Counter(
        partition_id
        for partition_id, _ in collect_sorted_rows(
            result, "spark_partition_id()", "highest"
        )
    )
    assert len(sizes) == 20 and max(sizes.values()) < 50


def test_revision_audit_spreads_hot_key_across_join_tasks(spark, monkeypatch):
    def capture_plan(df):
        plans.append(get_executed_plan(df))
        return df

    versions = spark.range(300).selectExpr(
        "id AS seq",
        "if(id < 200, 'tracked', string(id)) AS gsis_id",
        "2024S AS season",
        "1Y AS week",
        "timestamp_seconds(id) AS landed_at",
        *[f"double(id DIV 2) AS {stat}" for stat in STATS],
    )
    plans = []
    monkeypatch.setattr(quality, "materialize", capture_plan)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        audit = collect_sorted_rows(
            quality.audit_revisions(versions), "gsis_id", "versions", "changes"
        )
    assert audit == [("tracked", 200, 99)]
    assert re.search(r"Join \[gsis_id[^]]*share.*LeftSemi", plans[0])


def test_small_groups_skip_range_partitioning(skewed):
    assert range_partition_groups(skewed, ["key"], ["seq"]) is skewed


def test_row_numbers_match_native_window(skewed, either_way):
    order = [desc_nulls_last("value"), "seq"]
    expected = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert collect_sorted_rows(
        add_row_number(skewed, ["key"], order, "n")
    ) == collect_sorted_rows(expected)


def test_ties_get_equal_rank_across_slices(skewed, either_way):
    expected = skewed.selectExpr(
        "*", "rank() OVER (PARTITION BY key ORDER BY value DESC)"
    )
    assert collect_sorted_rows(
        rank_rows(skewed, ["key"], "value", "n", spread_by="seq")
    ) == collect_sorted_rows(expected)


def test_running_aggregates_match_native_windows(skewed, either_way):
    result = add_running_aggregates(
        range_partition_groups(skewed, ["key"], ["seq"]),
        ["key"],
        "seq",
        before={"previous": ("max", "struct(seq, value)"), "so_far": ("sum", "value")},
        after={"lowest_left": ("min", "value")},
    )
    ordered_window = "PARTITION BY key ORDER BY seq"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    assert collect_sorted_rows(
        result, "seq", "previous.value", "so_far", "lowest_left"
    ) == collect_sorted_rows(
        skewed,
        "seq",
        f"lag(value) OVER ({ordered_window})",
        f"coalesce(sum(value) OVER ({preceding_window}), 0)",
        f"min(value) OVER ({ordered_window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )


def test_team_history_handles_versions_spanning_slices(frame, either_way):
    clubs = "A" * 40 + "B" + "A" * 30 + "C" * 29
    rows = [("p", seq, club, None) for seq, club in enumerate(clubs)]
    snapshots = frame("player_id string, seq long, team string, pos string", *rows)
    assert collect_sorted_rows(
        team_history(snapshots), "version_no", "team", "from_seq", "to_seq", "sightings"
    ) == [
        (1, "A", 0, 40, 40),
        (2, "B", 40, 41, 1),
        (3, "A", 41, 71, 30),
        (4, "C", 71, None, 29),
    ]


def test_medians_match_with_and_without_range_partitioning(skewed, frame, request):
    small_groups = frame(
        "key string, seq long, value int",
        ("even", 1, 1),
        ("even", 2, 4),
        ("none", 3, None),
    )
    weekly = skewed.union(small_groups).selectExpr(
        "2024 AS season", "key AS player_id", "seq", "value"
    )
    drafted = weekly.selectExpr(
        "*", "'RB' AS position", "value * 5 AS pick", "seq % 90D AS vor"
    )
    aggregations = {
        "a": ("value", "median"),
        "b": ("seq", "median"),
        "c": ("value", "nunique"),
    }
    expected = collect_sorted_rows(
        reduce_seasons(weekly, aggregations)
    ), collect_sorted_rows(compute_round_returns(drafted))
    request.getfixturevalue("many_slices")
    assert (
        collect_sorted_rows(reduce_seasons(weekly, aggregations)),
        collect_sorted_rows(compute_round_returns(drafted)),
    ) == expected


def test_first_and_latest_per_key_preserve_entire_row(frame):
    df = frame(
        "key int, seq int, a string, b int",
        (1, 2, "new", None),
        (1, 1, None, 5),
        (1, 1, None, 5),
    )
    assert collect_sorted_rows(first_per_key(df, ["key"])) == [(1, 1, None, 5)]
    assert collect_sorted_rows(latest_per_key(df, ["key"])) == [(1, 2, "new", None)]


@pytest.mark.parametrize("limit", [3, 1000, 1500])
def test_top_per_group_is_exact_below_and_above_map_side_threshold(spark, limit):
    df = spark.range(0, 9000, 1, 4).selectExpr("id", "id < 10 AS small")
    top_rows = top_per_group(df, ["small"], [desc("id")], limit, "place").filter(
        "NOT small"
    )
    assert collect_as_dict(top_rows, "place", "id") == {
        rank: 9000 - rank for rank in range(1, limit + 1)
    }


def test_dimension_join_uses_aqe_skew_join_when_too_large_to_broadcast(spark):
    facts = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    dimension = spark.range(60_000).groupBy(expr("id div 2 AS key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            join_dimension(facts, dimension, ["key"])
        )


def test_starter_pairs_are_exact_with_oversized_lineups(frame):
    rng = random.Random(2)
    ids = [f"p{n:03}" for n in range(300)]
    lineups = [rng.sample(ids[:12], 4) for _ in range(80)]
    lineups += [[*rng.sample(ids[:290], 120), ids[-1], ids[-2]] for _ in range(14)] + [
        ids
    ]
    rosters = frame(
        "league_id string, week int, entry_no int, season int, starters array<string>",
        *[
            ("A", 1, entry_no, 2024, starters)
            for entry_no, starters in enumerate(lineups)
        ],
    )
    counts = Counter(
        pair for starters in lineups for pair in combinations(sorted(starters), 2)
    )
    top_pairs = sorted(counts, key=lambda pair: (-counts[pair], pair))[:8]
    assert (ids[-2], ids[-1]) in top_pairs
    expected = [
        (2024, rank, *pair, counts[pair]) for rank, pair in enumerate(top_pairs, 1)
    ]
    assert collect_sorted_rows(find_top_starter_pairs(rosters, count=8)) == expected


def test_starter_pairs_avoid_join_explosion_on_oversized_lineup(frame, monkeypatch):
    ids = [f"p{n:05}" for n in range(10_000)]
    join_row_counts = []

    def salted_join_spy(*args):
        df = salted_join(*args)
        join_row_counts.append(df.count())
        return df

    monkeypatch.setattr(pairs, "salted_join", salted_join_spy)
    rosters = frame(
        "league_id string, week int, entry_no int, season int, starters array<string>",
        *[
            ("A", 1, entry_no, 2024, starters)
            for entry_no, starters in enumerate([ids, ids[-2:]])
        ],
    )
    expected = [
        (1, *ids[-2:], 2),
        *[(rank, ids[0], ids[rank - 1], 1) for rank in range(2, 101)],
    ]
    assert (
        collect_sorted_rows(find_top_starter_pairs(rosters).drop("season")) == expected
    )
    assert sum(join_row_counts) < 5 * len(ids)


def test_connected_components_handle_long_chains_and_hubs(frame):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    star = [("hub", f"s{n}") for n in range(200)]
    edge_cases = [
        ("lone", None),
        (None, "other"),
        (None, None),
        ("loop", "loop"),
        ("s1", "hub"),
    ]
    components = connected_components(
        frame("a string, b string", *chain, *star, *edge_cases)
    )
    component_sizes = (
        components.groupBy("component").agg(F.min("node"), count("*")).drop("component")
    )
    assert collect_sorted_rows(component_sizes) == [
        ("c0", 121),
        ("hub", 201),
        ("lone", 1),
        ("loop", 1),
        ("other", 1),
    ]


def test_find_roots_handles_deep_trees(frame):
    edges = [(0, None), *[(n, n - 1) for n in range(1, 21)], (50, 3), (60, None)]
    expected = [*[(n, 0, n) for n in range(21)], (50, 0, 4), (60, 60, 0)]
    assert (
        collect_sorted_rows(find_roots(frame("node int, parent int", *edges)))
        == expected
    )
