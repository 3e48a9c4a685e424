import random

import pytest

from hashmark.functions.points import row_weighted_points, season_points
from hashmark.operators.shortlists import build_shortlists
from hashmark.operators.valuation import (
    Basis,
    Tiering,
    compute_replacement_levels,
    build_starter_pool,
    value_over_replacement,
)
from hashmark.rules import STATS
from tests.support.frames import collect_sorted_rows, collect_as_dict

TOTALS_SCHEMA = "player_id string, position string, fantasy_pts_season double"


@pytest.fixture
def passers(frame):
    """Return a factory for quarterback totals with sequential player IDs (00, 01, ...)."""
    return lambda *points: frame(
        TOTALS_SCHEMA, *[(f"{n:02}", "QB", p) for n, p in enumerate(points)]
    )


def collect_tiers(vor_df):
    return [tier for _, tier in collect_sorted_rows(vor_df, "player_id", "tier")]


def test_vor_is_relative_to_best_non_starter(frame):
    schema = TOTALS_SCHEMA.replace("double", "long")
    totals_df = frame(schema, ("A", "QB", 400), ("B", "QB", 350), ("C", "QB", 250))
    vor_df = value_over_replacement(
        totals_df, starters={"qb": 1}, teams=1, tiering=Tiering(size=0.5)
    )
    assert collect_sorted_rows(vor_df, "player_id", "vor", "tier") == [
        ("A", 50, 1),
        ("B", 0, 99),
        ("C", -100, 99),
    ]


def test_vor_is_null_for_unconfigured_and_unknown_positions(frame):
    totals_df = frame(
        TOTALS_SCHEMA, ("k", "K", 9.0), ("lower", "qb", 9.0), ("none", None, 9.0)
    )
    rows = collect_sorted_rows(
        value_over_replacement(totals_df), "player_id", "vor", "tier"
    )
    assert rows == [("k", None, 99), ("lower", None, 99), ("none", None, None)]


def test_replacement_level_ignores_null_and_nan_scores(passers):
    vor_df = value_over_replacement(passers(None, float("nan"), 9.0, 4.0), teams=3)
    assert collect_as_dict(vor_df, "player_id", "vor") == {
        "00": None,
        "01": None,
        "02": 5,
        "03": 0,
    }


def test_tied_players_get_distinct_ranks(passers):
    vor_df = value_over_replacement(passers(400, 400, 350), teams=1)
    assert collect_sorted_rows(vor_df, "replacement_pts", "tier") == [(400, 99)] * 3
    pool_df = build_starter_pool(passers(400, 400, 400), teams=1)
    assert collect_sorted_rows(pool_df, "player_id", "is_replacement") == [
        ("00", False),
        ("01", True),
    ]


@pytest.mark.parametrize(
    "size, expected",
    [
        (0.2, [1, 1, 1, 1]),
        (0.2, [1, 2, 3, 4, 5]),
        (0.2, [1, 1, 2, 3, 4, 5, 5]),
        (0.2, [1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5, 5]),
        (0.3, [1, 1, 2, 3, 4]),
        (2, [1]),
    ],
)
def test_quantile_tiers_bucket_ranks_above_replacement(passers, size, expected):
    totals_df = passers(*range(len(expected), -1, -1))
    vor_df = value_over_replacement(
        totals_df, teams=len(expected), tiering=Tiering(size=size)
    )
    assert collect_tiers(vor_df) == [*expected, 99]


@pytest.mark.parametrize(
    "width, expected", [(20, [1, 1, 1, 2, 5, 99]), (0.5, [1, 1, 79, 80, 200, 99])]
)
def test_fixed_width_tiers_bucket_points_below_replacement(passers, width, expected):
    totals_df = passers(50, 0, -39.9, -40, -100, None)
    assert (
        collect_tiers(
            value_over_replacement(totals_df, teams=1, tiering=Tiering("fixed", width))
        )
        == expected
    )


@pytest.mark.parametrize(
    "method, size", [("kmeans", 1), ("fixed", 0), ("quantile", -1)]
)
def test_tiering_rejects_unknown_method_and_non_positive_size(method, size):
    with pytest.raises(ValueError, match="tier"):
        Tiering(method, size)


def test_replacement_levels_handle_undersized_and_empty_pools(passers):
    lineups = {f"{count} qb": {"qb": count} for count in range(4)} | {"te": {"te": 1}}
    levels_df = compute_replacement_levels(
        passers(400, 350, 250), lineups, league_sizes=[1]
    )
    expected = {"0 qb": 400, "1 qb": 350, "2 qb": 250, "3 qb": 250, "te": None}
    assert collect_as_dict(levels_df, "lineup_name", "replacement_pts") == expected


def test_vor_with_custom_grouping_is_independent_of_partitioning_and_preserves_rows(
    frame,
):
    rng = random.Random(3)
    rows = [
        (
            f"league {n % 3}",
            f"p{n}",
            rng.choice(["QB", "RB", None]),
            float(rng.randint(0, 40)),
        )
        for n in range(600)
    ]
    totals_df = frame(f"league string, {TOTALS_SCHEMA}", *rows)
    basis = Basis(by=("league",))
    vor_df = value_over_replacement(totals_df, basis)
    assert collect_sorted_rows(vor_df) == collect_sorted_rows(
        value_over_replacement(totals_df.repartition(7), basis)
    )
    assert vor_df.count() == len(rows)
    for (_, position), group in vor_df.toPandas().groupby(["league", "position"]):
        assert (group.vor > 0).sum() <= {"QB": 12, "RB": 24}[position]
        assert group.sort_values(
            ["vor", "tier"], ascending=[False, True]
        ).tier.is_monotonic_increasing


@pytest.mark.parametrize("rule_sets", [5, 60], ids=["bar only", "bar and rivals"])
def test_shortlists_match_brute_force_ranking(frame, rule_sets):
    rng = random.Random(4)
    stats_schema = ", ".join(f"{stat} double" for stat in STATS)

    def make_random_stats() -> list[float]:
        return [float(rng.randrange(4))] * 5 + [
            float(rng.randrange(-1, 4)) for _ in range(4)
        ]

    def make_random_weights() -> dict[str, float]:
        return {stat: rng.choice([1.0, 1.1, 3.0] * 9 + [0, -2]) for stat in STATS}

    players_df = frame(
        f"season int, player_id string, position string, {stats_schema}",
        *[
            (2024, f"p{n:03}", rng.choice(["QB", None]), *make_random_stats())
            for n in range(600)
        ],
        *[(2024, f"k{n:03}", "K", *[0.0] * 9) for n in range(50)],
    )
    rules_df = frame(
        f"rule_set int, season int, weights struct<{stats_schema}>",
        *[
            (rule_set_id, 2024, make_random_weights())
            for rule_set_id in range(rule_sets)
        ],
    )
    requests_df = rules_df.selectExpr(
        "*", "stack(3, 'QB', 8, 'K', 3, NULL, 5) AS (position, depth)"
    )
    scored_df = requests_df.join(
        players_df.withColumnRenamed("position", "plays"), "season"
    ).select("*", season_points(row_weighted_points("weights")).alias("pts"))
    rank_expr = "row_number() OVER (PARTITION BY rule_set, position ORDER BY pts DESC, player_id)"
    ranked_df = scored_df.where("position <=> plays").selectExpr(
        "*", f"{rank_expr} AS pool_rank"
    )
    columns = ("rule_set", "position", "pool_rank", "player_id")
    expected = collect_sorted_rows(ranked_df.where("pool_rank <= depth"), *columns)
    assert (
        collect_sorted_rows(build_shortlists(requests_df, players_df), *columns)
        == expected
    )
