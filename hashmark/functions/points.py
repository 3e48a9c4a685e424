"""Expressions for calculating fantasy points."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rint, try_divide

from hashmark.functions.sql import literal, quote
from hashmark.rules import STATS

# Floating-point sums vary slightly with row order. Rounding to this many decimal places makes
# equal scores tie exactly, regardless of how the data is partitioned.
DECIMALS = 6


def _stat_or_zero(*path: str) -> str:
    return f"coalesce(nanvl(double({'.'.join(map(quote, path))}), 0D), 0D)"


def weighted_points(rules: Mapping[str, float]) -> Column:
    """Compute the weighted sum of the stat columns, treating null and NaN stats as 0."""
    terms = [
        f"{_stat_or_zero(name)} * {literal(float(weight))}"
        for name, weight in rules.items()
    ]
    return expr(" + ".join(terms))


def row_weighted_points(weights: str) -> Column:
    """Compute ``weighted_points`` using per-row weights from a struct column."""
    return expr(
        " + ".join(f"{_stat_or_zero(name)} * {weights}.{name}" for name in STATS)
    )


def weighted_points_sql(stats: str, weights: str) -> str:
    """Build the SQL equivalent of ``row_weighted_points``, also reading stats from a struct."""
    return " + ".join(
        f"{_stat_or_zero(stats, name)} * {weights}.{name}" for name in STATS
    )


def round_float_noise(points: Column | str) -> Column:
    """Round points to remove floating-point summation error."""
    return F.round(points, DECIMALS)


def season_points(total: Column | str) -> Column:
    """Round a season total and cast it to a 32-bit float for storage and comparison."""
    return round_float_noise(total).cast("float")


def round_tenths(points: Column) -> Column:
    """Round points for display: multiply by 10, round half to even, then divide by 10."""
    return rint(points * 10) / 10


def value_vs_adp(vor: Column | str, adp: Column | str) -> Column:
    """Divide value over replacement by ADP, returning null if ADP is null or 0."""
    return try_divide(vor, adp)
