"""Fit draft value as a non-increasing function of pick number (isotonic regression).

The fit uses the pool adjacent violators algorithm, whose result is independent of merge order. A
position with too many picks for one task is therefore pooled iteratively in chunks with alternating
boundaries, until its pools fit in one chunk or no violations remain.
"""

from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.operators.ordering import (
    add_running_aggregates,
    add_row_number,
    range_partition_groups,
)
from hashmark.scratch import materialize, write_and_reload

POOLS_PER_TASK = 100_000

_POOL_SCHEMA = "position string, pick_no bigint, players bigint, total double"


def _pool_adjacent_violators(chunk: pd.DataFrame) -> pd.DataFrame:
    """Merge each pool, keyed by its first pick, into the previous one while its mean is higher."""
    pools: list[tuple[int, int, float]] = []
    for first_pick, num_players, total in sorted(
        zip(chunk.pick_no, chunk.players, chunk.total)
    ):
        while pools and total / num_players > pools[-1][2] / pools[-1][1]:
            first_pick, prev_num_players, prev_total = pools.pop()
            num_players = num_players + prev_num_players
            total = total + prev_total
        pools.append((first_pick, num_players, total))
    pooled = pd.DataFrame(pools, columns=["pick_no", "players", "total"])
    return pooled.assign(position=chunk.position.iloc[0])


def _pool(pools: DataFrame, pools_per_task: int) -> DataFrame:
    count_history = []
    for offset in cycle((0, pools_per_task // 2)):
        group_sizes = pools.groupBy("position").count()
        pool_count, max_group_size = group_sizes.selectExpr(
            "sum(count)", "coalesce(max(count), 0)"
        ).first()
        if max_group_size <= pools_per_task:
            return pools.groupBy("position").applyInPandas(
                _pool_adjacent_violators, _POOL_SCHEMA
            )
        if count_history[-2:] == [pool_count, pool_count]:
            return pools
        count_history.append(pool_count)
        chunk = expr(f"(place + {offset}) div {pools_per_task}")
        chunks = add_row_number(pools, ["position"], ["pick_no"], "place").groupBy(
            "position", chunk
        )
        pools = write_and_reload(
            chunks.applyInPandas(_pool_adjacent_violators, _POOL_SCHEMA)
        )


def fit_value_curve(
    drafted: DataFrame, pools_per_task: int = POOLS_PER_TASK
) -> DataFrame:
    """Return the observed mean and fitted ``expected_vor`` per position and pick (rounded up)."""
    pick_totals = materialize(
        drafted.groupBy("position", expr("ceil(pick) AS pick_no")).agg(
            expr("count(*) AS players"), expr("sum(vor) AS total")
        )
    )
    pool_means = _pool(pick_totals, pools_per_task).selectExpr(
        "position", "pick_no", "total / players AS level"
    )
    picks_with_means = materialize(
        pick_totals.join(pool_means, ["position", "pick_no"], "left")
    )
    pool_start_agg = ("max", "if(level IS NULL, NULL, struct(pick_no, level))")
    partitioned = range_partition_groups(picks_with_means, ["position"], ["pick_no"])
    return add_running_aggregates(
        partitioned, ["position"], "pick_no", before={"pool": pool_start_agg}
    ).selectExpr(
        "position",
        "pick_no",
        "players",
        "total / players AS mean_vor",
        "coalesce(level, pool.level) AS expected_vor",
    )
