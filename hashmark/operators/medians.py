"""Exact medians and distinct counts for groups that are too large to aggregate in one task.

Spark's built-in ``median`` and ``collect_set`` hold all distinct values of a group in one task.
They are faster whenever ``ordering.has_large_group`` is false.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from hashmark.operators.ordering import add_running_aggregates, range_partition_groups
from hashmark.scratch import materialize


def median_and_distinct(df: DataFrame, by: Sequence[str], value: Column) -> DataFrame:
    """Compute ``median`` and the distinct count ``nunique`` for each group with a non-null value."""
    values = df.select(*by, value.alias("value")).filter("value IS NOT NULL")
    value_counts = materialize(values.groupBy(*by, "value").count())
    cumulative_counts = add_running_aggregates(
        range_partition_groups(value_counts, by, ["value"]),
        by,
        "value",
        before={"below": ("sum", "count")},
        after={"above": ("sum", "count")},
    )
    # The one or two middle values are those with no more than half of the rows on either side.
    return cumulative_counts.groupBy(*by).agg(
        expr("avg(double(value)) FILTER (WHERE abs(below - above) <= count) AS median"),
        expr("count(*) AS nunique"),
    )
