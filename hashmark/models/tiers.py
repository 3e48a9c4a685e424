"""Cluster players into tiers by natural breaks in season points (one-dimensional k-means).

Spark aggregates each position into a histogram, whose optimal breaks are found exactly by dynamic
programming. Bins are at most 1/64 of a standard deviation wide. This gives a few hundred bins for
any number of players, with an approximation error under 1.6% of the single-tier clustering cost.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from hashmark.operators.picking import top_per_group
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import STARTING_POSITIONS

NUM_TIERS = 5
BINS_PER_STDDEV = 64

GROUP_KEYS = ["season", "position"]


def _split_histogram_into_tiers(bins: pd.DataFrame, num_tiers: int) -> pd.DataFrame:
    """Return the minimum and mean score of each tier, best tier first."""
    bins = bins.sort_values("low", ascending=False)
    cum_players = np.concatenate([[0], bins.players.cumsum()])
    cum_points = np.concatenate([[0], bins.points.cumsum()])
    centred = cum_points - cum_players * cum_points[-1] / cum_players[-1]

    # Minimising the within-tier sum of squares is equivalent to maximising the between-tier sum.
    num_tiers = min(num_tiers, len(bins))
    objective = np.full((num_tiers + 1, len(bins) + 1), -np.inf)
    objective[0, 0] = 0
    tier_start = np.zeros(objective.shape, dtype=int)
    for end in range(1, len(bins) + 1):
        last_tier_ss = (centred[end] - centred[:end]) ** 2 / (
            cum_players[end] - cum_players[:end]
        )
        candidates = objective[:-1, :end] + last_tier_ss
        objective[1:, end], tier_start[1:, end] = candidates.max(
            axis=1
        ), candidates.argmax(axis=1)

    edges = [len(bins)]
    for tier in range(num_tiers, 0, -1):
        edges.insert(0, tier_start[tier, edges[0]])
    lower_bounds = bins.low.to_numpy()[np.array(edges[1:]) - 1]
    means = np.diff(cum_points[edges]) / np.diff(cum_players[edges])
    return pd.DataFrame(
        {**bins[GROUP_KEYS].iloc[0], "floors": [lower_bounds], "means": [means]}
    )


def assign_natural_tiers(players: DataFrame, num_tiers: int = NUM_TIERS) -> DataFrame:
    """Assign each player at a starting position a ``natural_tier`` and that tier's mean points."""
    eligible = filter_by_values(players, position=STARTING_POSITIONS).selectExpr(
        "*", "double(fantasy_pts_season) AS pts"
    )
    score_counts = eligible.groupBy(*GROUP_KEYS, "pts").count()
    # Round down to a power of two, because the raw standard deviation varies with summation order.
    width_sql = f"pow(2, floor(log2(stddev_pop(pts) / {BINS_PER_STDDEV}))) AS width"
    bin_widths = eligible.groupBy(*GROUP_KEYS).agg(expr(width_sql))
    # Give each top score its own bin, so there are enough bins even when there is an outlier.
    top_scores = top_per_group(
        score_counts, GROUP_KEYS, [desc("pts")], num_tiers, "place"
    )
    top_score_cutoffs = top_scores.groupBy(*GROUP_KEYS).agg(expr("min(pts) AS summit"))

    # Every broadcast table here has one row per season and starting position.
    histogram = (
        score_counts.join(broadcast(bin_widths), GROUP_KEYS)
        .join(broadcast(top_score_cutoffs), GROUP_KEYS)
        .selectExpr(
            "*", "floor(pts / width) AS bin", "if(pts >= summit, pts, NULL) AS own_bin"
        )
        .groupBy(*GROUP_KEYS, "bin", "own_bin")
        .agg(
            expr("min(pts) AS low"),
            expr("sum(count) AS players"),
            expr("sum(count * pts) AS points"),
        )
    )

    def split_into_tiers(bins: pd.DataFrame) -> pd.DataFrame:
        return _split_histogram_into_tiers(bins, num_tiers)

    tier_breaks = histogram.groupBy(*GROUP_KEYS).applyInPandas(
        split_into_tiers,
        "season smallint, position string, floors array<double>, means array<double>",
    )
    return (
        eligible.join(broadcast(tier_breaks), GROUP_KEYS)
        .selectExpr("*", "size(filter(floors, floor -> floor > pts)) AS tiers_above")
        .selectExpr(
            "season",
            "player_id",
            "position",
            "fantasy_pts_season",
            "tiers_above + 1 AS natural_tier",
            "means[tiers_above] AS tier_mean",
        )
    )
