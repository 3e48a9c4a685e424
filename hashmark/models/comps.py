"""Exact k-nearest-neighbour search for the most similar seasons of other players.

Each position's stat profiles are recursively partitioned into cells of bounded size, splitting each
cell on its highest-variance axis (a k-d tree stored as tables). Each query first searches its own
cell. The k-th neighbour's distance sets a search radius, and cells outside that radius are pruned.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from hashmark.functions.sql import literal
from hashmark.operators.identity import attach_position
from hashmark.operators.joins import join_dimension
from hashmark.operators.picking import top_per_group
from hashmark.operators.shaping import filter_by_values, union_all
from hashmark.rules import HALF_PPR, STARTING_POSITIONS, STATS
from hashmark.scratch import materialize, write_and_reload

NUM_COMPS = 5
CELL_SIZE = 1024
BUCKETS_PER_SPLIT = 4
QUERIES_PER_BLOCK = 1024

PLAYER_SEASON_KEY = ["season", "player_id"]
_COMP_SCHEMA = (
    "season smallint, player_id string, position string, comp_season smallint, "
    "comp_player_id string, distance double"
)


def build_stat_profiles(weekly_stats: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Compute points per game from each of the nine stats, per starting-position player-season."""
    # Adding zero normalizes -0.0 to 0.0, so that equal profiles have the same representation.
    stat_exprs = [
        f"avg(coalesce({stat}, 0)) * {literal(w)} + 0D" for stat, w in HALF_PPR.items()
    ]
    player_seasons = weekly_stats.where("player_id IS NOT NULL").groupBy(
        *PLAYER_SEASON_KEY
    )
    profiles = player_seasons.agg(expr(f"array({', '.join(stat_exprs)}) AS profile"))
    return filter_by_values(
        attach_position(profiles, crosswalk), position=STARTING_POSITIONS
    )


def _nearest_in_cell(
    queries: pd.DataFrame, cell: pd.DataFrame, *, count: int
) -> pd.DataFrame:
    """Find each query's ``count`` nearest seasons of other players within its search radius."""
    if queries.empty or cell.empty:
        return pd.DataFrame()
    query_vectors = np.stack(queries.profile)
    cell_vectors = np.stack(cell.profile)
    query_vectors = query_vectors - cell_vectors[0]
    cell_vectors = cell_vectors - cell_vectors[0]
    player_codes = pd.factorize(pd.concat([queries.player_id, cell.player_id]))[0]
    query_players = player_codes[: len(query_vectors)]
    cell_players = player_codes[len(query_vectors) :]
    count = min(count, len(cell_vectors))
    nearest = []
    for start in range(0, len(query_vectors), QUERIES_PER_BLOCK):
        block = slice(start, start + QUERIES_PER_BLOCK)
        partial_sq_dist = (cell_vectors**2).sum(axis=1) - 2 * query_vectors[
            block
        ] @ cell_vectors.T
        partial_sq_dist[query_players[block, None] == cell_players] = np.inf
        nearest.append(
            np.argpartition(partial_sq_dist, count - 1, axis=1)[:, :count].ravel()
        )
    query_idx = np.repeat(np.arange(len(query_vectors)), count)
    comp_idx = np.concatenate(nearest)
    distance = np.linalg.norm(query_vectors[query_idx] - cell_vectors[comp_idx], axis=1)
    is_valid = (query_players[query_idx] != cell_players[comp_idx]) & (
        distance < queries.radius.to_numpy()[query_idx]
    )
    return queries.iloc[query_idx[is_valid]][[*PLAYER_SEASON_KEY, "position"]].assign(
        comp_season=cell.season.to_numpy()[comp_idx[is_valid]],
        comp_player_id=cell.player_id.to_numpy()[comp_idx[is_valid]],
        distance=distance[is_valid],
    )


def _search_cells(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    cells = points.selectExpr(
        *[f"{name} AS {name}" for name in ("cell", *PLAYER_SEASON_KEY, "profile")]
    )
    cogrouped = queries.groupBy("cell").cogroup(cells.groupBy("cell"))
    return cogrouped.applyInPandas(partial(_nearest_in_cell, count=count), _COMP_SCHEMA)


def _bucket_index(value: str) -> str:
    return f"size(filter(cuts, cut -> cut < {value}))"


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``cell``, and each level's splits (``axis``, ``cuts``)."""
    axes = range(len(STATS))
    variances_sql = ", ".join(
        f"if(min(profile[{axis}]) < max(profile[{axis}]), var_pop(profile[{axis}]), -1)"
        for axis in axes
    )
    quantiles_sql = ", ".join(
        str(bucket / BUCKETS_PER_SPLIT) for bucket in range(1, BUCKETS_PER_SPLIT)
    )
    points = points.withColumn("cell", col("position"))
    tree_levels = []
    while True:
        oversized_cells = materialize(
            points.groupBy("cell")
            .agg(expr("count(*) AS size"), expr(f"array({variances_sql}) AS spreads"))
            .where(f"size > {cell_size} AND array_max(spreads) >= 0")
            .selectExpr(
                "cell", "int(array_position(spreads, array_max(spreads))) - 1 AS axis"
            )
        )
        if oversized_cells.isEmpty():
            return points, tree_levels
        # Keep cut points below the maximum (using the minimum as a last resort) so every cell splits.
        splits = write_and_reload(
            join_dimension(points, oversized_cells, ["cell"], "inner")
            .selectExpr("cell", "axis", "profile[axis] AS x")
            .groupBy("cell", "axis")
            .agg(
                expr(f"percentile_approx(x, array({quantiles_sql}), 100) AS cuts"),
                expr(
                    "if(avg(x) < max(x), greatest(avg(x), min(x)), min(x)) AS fallback"
                ),
                expr("max(x) AS high"),
            )
            .selectExpr(
                "cell",
                "axis",
                "array_distinct(transform(cuts, cut -> if(cut < high, cut, fallback))) AS cuts",
            )
        )
        tree_levels.append(splits)
        child_cell_sql = f"concat_ws('/', cell, if(axis IS NULL, NULL, {_bucket_index('profile[axis]')}))"
        points = materialize(
            join_dimension(points, splits, ["cell"])
            .withColumn("cell", expr(child_cell_sql))
            .drop("axis", "cuts")
        )


def _replicate_to_nearby_cells(
    queries: DataFrame, tree_levels: list[DataFrame]
) -> DataFrame:
    """Replicate each query to every other cell that its search radius may overlap."""
    buckets_sql = f"sequence({_bucket_index('profile[axis] - radius')}, {_bucket_index('profile[axis] + radius')})"
    probes = queries.selectExpr("* EXCEPT (cell)", "cell AS home", "position AS cell")
    for splits in tree_levels:
        probes = (
            join_dimension(probes, splits, ["cell"])
            .selectExpr(
                "*", f"explode_outer(if(axis IS NULL, NULL, {buckets_sql})) AS slab"
            )
            .selectExpr(
                "* EXCEPT (cell, axis, cuts, slab)",
                "concat_ws('/', cell, slab) AS cell",
            )
        )
    return probes.where("cell != home").drop("home")


def find_player_comps(
    profiles: DataFrame, count: int = NUM_COMPS, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Find each profile's ``count`` nearest neighbours.

    Candidates are the profiles of other players at the same position, from any season.
    """
    profiles = materialize(profiles)
    # Duplicate profiles cannot be split across cells. Keep just enough representatives to leave
    # ``count`` after excluding the query player's own seasons.
    max_duplicates = count + profiles.select("season").distinct().count()
    profile_key = ["position", "profile"]
    representatives = materialize(
        top_per_group(
            profiles, profile_key, PLAYER_SEASON_KEY, max_duplicates, "copy"
        ).drop("copy")
    )
    candidates = representatives.selectExpr(
        *profile_key, "season AS comp_season", "player_id AS comp_player_id"
    )
    exact_matches = (
        profiles.join(representatives, PLAYER_SEASON_KEY, "left_anti")
        .join(candidates, profile_key)
        .where("player_id != comp_player_id")
        .selectExpr("* EXCEPT (profile)", "0D AS distance")
    )

    points, tree_levels = _partition_into_cells(representatives, cell_size)
    same_cell_matches = materialize(
        _search_cells(points.selectExpr("*", "double('inf') AS radius"), points, count)
    )
    matches = [exact_matches, same_cell_matches]
    if tree_levels:
        radius = expr(f"if(count(*) = {count}, max(distance), NULL) AS radius")
        queries = points.join(
            same_cell_matches.groupBy(*PLAYER_SEASON_KEY).agg(radius),
            PLAYER_SEASON_KEY,
            "left",
        )
        probes = _replicate_to_nearby_cells(
            queries.fillna({"radius": float("inf")}), tree_levels
        )
        matches.append(_search_cells(probes, points, count))

    order_by = ["distance", "comp_season", "comp_player_id"]
    return top_per_group(
        union_all(matches), PLAYER_SEASON_KEY, order_by, count, "comp_rank"
    ).select(
        *PLAYER_SEASON_KEY,
        "comp_rank",
        "position",
        "comp_season",
        "comp_player_id",
        "distance",
    )
