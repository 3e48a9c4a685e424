import pytest
from pyspark.sql import functions as F

from hashmark import SchemaError
from hashmark.operators.scoring import (
    aggregate_season,
    score_weekly,
    season_totals,
    filter_valid_formats,
)
from tests.support.frames import collect_sorted_rows

NAN = float("nan")


@pytest.fixture
def weeks(frame):
    return frame(
        "player_id string, season int, week int, fantasy_pts double, rush_yds double",
        ("x", 2023, 3, 15.0, None),
        ("x", 2023, 1, None, 40.0),
        ("x", 2023, 2, 10.0, 60.0),
        ("x", 2023, 4, NAN, NAN),
        (None, 2023, 1, 99.0, 1.0),
        ("x", None, 1, 99.0, 1.0),
    )


def test_points_are_the_weighted_sum_of_stats(frame):
    stats_df = frame("pass_yds long, pass_tds long, rush_yds long", (300, 3, 20))
    scored_df = score_weekly(
        stats_df, {"pass_yds": 0.04, "pass_tds": 4, "rush_yds": 0.1}
    )
    assert collect_sorted_rows(scored_df) == [(300, 3, 20, 26.0)]


def test_missing_values_score_zero_and_existing_points_are_overwritten(frame):
    stats_df = frame(
        "a double, b double, fantasy_pts double", (1.0, NAN, 7.0), (None, None, 7.0)
    )
    assert collect_sorted_rows(
        score_weekly(stats_df, {"a": 2, "b": 3}), "a", "fantasy_pts"
    ) == [(1, 2), (None, 0)]


def test_missing_stat_columns_default_to_zero_with_one_warning(frame, caplog):
    stats_df = frame("a long, unscored long", (3, 4))
    scored_df = score_weekly(stats_df, {"a": 2, "y": 5, "z": 5}, drop_stats=True)
    assert scored_df.first().asDict() == {
        "unscored": 4,
        "y": 0,
        "z": 0,
        "fantasy_pts": 6,
    }
    assert caplog.messages == ["Stats not in the data count as 0: y, z"]


def test_rule_with_mismatched_case_does_not_score_or_overwrite_column(frame):
    assert collect_sorted_rows(
        score_weekly(frame("a long, b long", (3, 4)), {"a": 1, "B": 10})
    ) == [(3, 4, 3)]


@pytest.mark.parametrize("rules", [{}, {"z": 1}])
def test_scoring_raises_when_no_rule_matches_a_column(frame, rules):
    with pytest.raises(SchemaError, match="No scoring rule"):
        score_weekly(frame("a long"), rules)


@pytest.mark.parametrize(
    "reducer, expected",
    [
        ("sum", 25),
        ("mean", 12.5),
        ("min", 10),
        ("max", 15),
        ("median", 12.5),
        ("count", 2),
        ("size", 4),
        ("nunique", 2),
        ("std", 12.5**0.5),
        ("var", 12.5),
        ("prod", 150),
        ("first", 10),
        ("last", 15),
        (lambda points: F.max(points) - F.min(points), 5),
    ],
)
def test_reducers_skip_missing_values_and_null_keys(weeks, reducer, expected):
    totals_df = aggregate_season(weeks, reducer)
    assert totals_df.dtypes[-1] == ("fantasy_pts_season", "float")
    assert collect_sorted_rows(totals_df) == [(2023, "x", pytest.approx(expected))]


def test_aggregation_supports_per_column_reducers(weeks):
    totals_df = aggregate_season(weeks, {"fantasy_pts": "mean", "rush_yds": "sum"})
    assert collect_sorted_rows(totals_df, "fantasy_pts_season", "rush_yds") == [
        (12.5, 100)
    ]
    assert collect_sorted_rows(
        aggregate_season(weeks, "max", points="rush_yds"), "fantasy_pts_season"
    ) == [(60,)]


def test_sum_of_all_null_values_is_zero(weeks):
    assert collect_sorted_rows(aggregate_season(weeks.filter("week = 1"))) == [
        (2023, "x", 0)
    ]


def test_aggregation_rejects_invalid_arguments(weeks):
    with pytest.raises(ValueError, match="Unknown reducer"):
        aggregate_season(weeks, "mode")
    with pytest.raises(SchemaError, match="Missing proj_pts"):
        aggregate_season(weeks, points="proj_pts")
    with pytest.raises(SchemaError, match="must include the points column"):
        aggregate_season(weeks, {"rush_yds": "sum"})


def test_season_totals_use_existing_points_or_default_to_half_ppr(weeks):
    assert collect_sorted_rows(season_totals(weeks), "fantasy_pts_season") == [(25,)]
    assert collect_sorted_rows(
        season_totals(weeks.drop("fantasy_pts")), "fantasy_pts_season"
    ) == [(10,)]


def test_formats_without_valid_rules_are_logged_and_dropped(caplog):
    formats = filter_valid_formats(
        {"kick": {"fg_made": 3.0, "rec_rec": 1.0}, "defence": {"def_int": 2.0}}
    )
    assert list(formats) == ["kick"] and sum(formats["kick"].values()) == 1
    assert (
        "unknown stats: fg_made" in caplog.text
        and "defence has no usable rule" in caplog.text
    )
