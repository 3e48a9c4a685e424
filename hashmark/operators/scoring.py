"""Compute fantasy points from stats and aggregate weekly rows by season."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    max_by,
    median,
    min_by,
    product,
    size,
    stddev_samp,
    struct,
    var_samp,
    when,
)

from hashmark.errors import SchemaError
from hashmark.functions.points import (
    row_weighted_points,
    season_points,
    round_float_noise,
    weighted_points,
)
from hashmark.functions.sql import quote
from hashmark.operators.joins import order_keys_by_cardinality
from hashmark.operators.medians import median_and_distinct
from hashmark.operators.ordering import has_large_group
from hashmark.operators.shaping import cross_join_settings, require_columns
from hashmark.rules import HALF_PPR, STATS
from hashmark.scratch import materialize

log = logging.getLogger(__name__)

PLAYER_SEASON_KEYS = ("season", "player_id")
PLAYER_WEEK_KEYS = ("season", "week", "player_id")
WEEK_ORDER = ("week", "seq")

# A reducer's name, or a function that builds a Spark aggregate from a column.
Reducer = str | Callable[[Column], Column]


def _product(value: Column) -> Column:
    # A product of many values can overflow, and infinity times a later zero would be NaN.
    return when(bool_or(value == 0), 0.0).otherwise(coalesce(product(value), lit(1.0)))


# All of these skip nulls, except size.
REDUCERS: Mapping[str, Callable[[Column], Column]] = {
    "sum": lambda value: coalesce(F.sum(value), lit(0)),
    "mean": avg,
    "min": F.min,
    "max": F.max,
    "median": median,
    "count": count,
    "size": lambda _: count("*"),
    "nunique": lambda value: size(collect_set(value)).cast("bigint"),
    "std": stddev_samp,
    "var": var_samp,
    "prod": _product,
}
WEEK_ORDERED_REDUCERS = {"first": min_by, "last": max_by}

# These buffer a group's values, so the work is split up when the data is skewed towards one player.
HOLISTIC_REDUCERS = ("median", "nunique")


def score_weekly(
    stats: DataFrame,
    rules: Mapping[str, float] = HALF_PPR,
    *,
    drop_stats: bool = False,
    rounded: bool = True,
) -> DataFrame:
    """Set ``fantasy_pts`` to the weighted sum of the stats in ``rules``.

    Null stats count as 0. Missing stat columns are added as 0 and logged in a single warning.
    ``drop_stats`` drops the stat columns used in the score. ``rounded`` can be disabled when the
    points will only be summed.
    """
    valid_rules = {
        stat: weight for stat, weight in rules.items() if stat in stats.columns
    }
    if not valid_rules:
        raise SchemaError(
            f"No scoring rule names an existing column; the rules are {list(rules)}"
        )
    missing = [stat for stat in rules if stat not in valid_rules]
    if missing:
        log.warning("Stats not in the data count as 0: %s", ", ".join(missing))
    # Spark ignores case in column names, so a zero column 'Rush_Yds' would overwrite 'rush_yds'.
    existing_cols = {name.lower() for name in stats.columns}
    zero_cols = {
        stat: lit(0.0) for stat in missing if stat.lower() not in existing_cols
    }
    points = weighted_points(valid_rules)
    scored = stats.withColumns(
        {**zero_cols, "fantasy_pts": round_float_noise(points) if rounded else points}
    )
    return scored.drop(*valid_rules.keys() - {"fantasy_pts"}) if drop_stats else scored


def score_if_absent(
    weekly: DataFrame, rules: Mapping[str, float] = HALF_PPR
) -> DataFrame:
    """Compute ``fantasy_pts`` from ``rules`` unless the column already exists."""
    return (
        weekly
        if "fantasy_pts" in weekly.columns
        else score_weekly(weekly, rules, rounded=False)
    )


def reduce_seasons(
    weekly: DataFrame, agg_specs: Mapping[str, tuple[str, Reducer]]
) -> DataFrame:
    """Aggregate by season and player; ``agg_specs`` maps output names to (column, reducer) pairs.

    Rows with a null player or season are dropped and NaN counts as null. ``first`` and ``last``
    order by week, then ``seq``. ``median`` and ``nunique`` are exact and checkpoint their input.
    """
    source_cols = {source_col for source_col, _ in agg_specs.values()}
    require_columns(weekly, [*PLAYER_SEASON_KEYS, *source_cols], "weekly rows")
    valid_df = weekly.filter("season IS NOT NULL AND player_id IS NOT NULL")
    holistic_specs = {
        name: spec for name, spec in agg_specs.items() if spec[1] in HOLISTIC_REDUCERS
    }
    if holistic_specs:
        unused_cols = set(valid_df.columns) - {
            *PLAYER_SEASON_KEYS,
            *WEEK_ORDER,
            *source_cols,
        }
        valid_df = materialize(valid_df.drop(*unused_cols))
        holistic_specs = (
            holistic_specs if has_large_group(valid_df, PLAYER_SEASON_KEYS) else {}
        )

    aggregates = [
        _apply_reducer(valid_df, *agg_specs[name]).alias(name)
        for name in agg_specs
        if name not in holistic_specs
    ]
    reduced = valid_df.groupBy(*order_keys_by_cardinality(PLAYER_SEASON_KEYS)).agg(
        *aggregates or [count("*")]
    )
    for name, (source_col, reducer) in holistic_specs.items():
        exact_aggs = median_and_distinct(
            valid_df, PLAYER_SEASON_KEYS, _nan_to_null(valid_df, source_col)
        )
        result = exact_aggs.selectExpr(
            *PLAYER_SEASON_KEYS, f"{reducer} AS {quote(name)}"
        )
        reduced = reduced.join(result, list(PLAYER_SEASON_KEYS), "left")
        if reducer == "nunique":
            reduced = reduced.fillna({name: 0})
    return reduced.selectExpr(*PLAYER_SEASON_KEYS, *map(quote, agg_specs))


def _nan_to_null(weekly: DataFrame, source_col: str) -> Column:
    can_be_nan = dict(weekly.dtypes)[source_col] in ("double", "float")
    return expr(
        f"nanvl({quote(source_col)}, NULL)" if can_be_nan else quote(source_col)
    )


def _apply_reducer(weekly: DataFrame, source_col: str, reducer: Reducer) -> Column:
    value = _nan_to_null(weekly, source_col)
    if callable(reducer):
        return reducer(value)
    if reducer in REDUCERS:
        return REDUCERS[reducer](value)
    if reducer in WEEK_ORDERED_REDUCERS:
        require_columns(weekly, ["week"], f"weekly rows to take the {reducer} of")
        sort_key = struct(*[name for name in WEEK_ORDER if name in weekly.columns])
        return WEEK_ORDERED_REDUCERS[reducer](value, when(value.isNotNull(), sort_key))
    raise ValueError(
        f"Unknown reducer {reducer!r}; use one of {[*REDUCERS, *WEEK_ORDERED_REDUCERS]}"
    )


def aggregate_season(
    scored: DataFrame,
    agg: Reducer | Mapping[str, Reducer] = "sum",
    points: str = "fantasy_pts",
    **named_aggs: tuple[str, Reducer],
) -> DataFrame:
    """Aggregate weekly rows to seasons with one reducer for the points, or with one per column.

    The points become the 32-bit ``fantasy_pts_season`` and other columns keep their names.
    ``named_aggs`` adds aggregates under new names, as in ``weeks=("week", "nunique")``.
    """
    reducers = dict(agg) if isinstance(agg, Mapping) else {points: agg}
    if points not in reducers:
        raise SchemaError(f"The reducers must include the points column {points}")
    agg_specs = {
        "fantasy_pts_season" if source_col == points else source_col: (
            source_col,
            reducer,
        )
        for source_col, reducer in reducers.items()
    }
    total = col("fantasy_pts_season")
    float_total = (
        season_points(total) if reducers[points] == "sum" else total.cast("float")
    )
    return reduce_seasons(scored, agg_specs | named_aggs).withColumn(
        "fantasy_pts_season", float_total
    )


def season_totals(
    weekly: DataFrame,
    rules: Mapping[str, float] = HALF_PPR,
    **named_aggs: tuple[str, Reducer],
) -> DataFrame:
    """Sum each player's points per season, scoring the weekly rows first if needed."""
    return aggregate_season(score_if_absent(weekly, rules), **named_aggs)


def sum_season_stats(weekly: DataFrame) -> DataFrame:
    """Sum each player's nine stats per season.

    Scoring is linear, so any number of rule sets can be applied to these sums instead of the weeks.
    """
    return reduce_seasons(weekly, {stat: (stat, "sum") for stat in STATS})


def sum_weekly_stats(weekly: DataFrame) -> DataFrame:
    """Sum the stats per season, week and player, combining stat ids that share a host id."""
    by_week = weekly.filter("player_id IS NOT NULL").groupBy(*PLAYER_WEEK_KEYS)
    return by_week.agg(*[expr(f"sum({stat}) AS {stat}") for stat in STATS])


def sum_weekly_points(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sum ``fantasy_pts`` per season, week and player, combining stat ids that share a host id."""
    by_week = scored.filter("player_id IS NOT NULL").groupBy(*PLAYER_WEEK_KEYS, *keep)
    return by_week.agg(round_float_noise(F.sum("fantasy_pts")).alias("fantasy_pts"))


def filter_valid_formats(
    formats: Mapping[str, Mapping[str, float]],
) -> dict[str, dict[str, float]]:
    """Return all nine weights for each format that scores a known stat, and warn about the rest."""
    valid_formats = {}
    for name, rules in formats.items():
        unknown_stats = [stat for stat in rules if stat not in STATS]
        if unknown_stats:
            log.warning(
                "Format %s has rules for unknown stats: %s",
                name,
                ", ".join(unknown_stats),
            )
        if len(unknown_stats) == len(rules):
            log.warning("Format %s has no usable rule and is left out", name)
        else:
            valid_formats[name] = {stat: rules.get(stat, 0.0) for stat in STATS}
    return valid_formats


def score_formats(
    stats: DataFrame, formats: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Score each row once per valid format, adding ``format_name`` and unrounded ``fantasy_pts``."""
    settings = [
        {"format_name": name, "weights": w}
        for name, w in filter_valid_formats(formats).items()
    ]
    weights_schema = ", ".join(f"{stat} double" for stat in STATS)
    per_format = cross_join_settings(
        stats, settings, f"format_name string, weights struct<{weights_schema}>"
    )
    return per_format.withColumn("fantasy_pts", row_weighted_points("weights")).drop(
        "weights"
    )
