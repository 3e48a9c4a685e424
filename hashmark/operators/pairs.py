"""Exact counts of the player pairs most often started together, without enumerating all pairs.

A pair is never started more often than either of its players (the Apriori property). Pairs among
the most-started players set a minimum support threshold, the ``bar`` column, and players below
it are pruned before pairing.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, expr, min_by

from hashmark.functions.ids import distinct_player_ids
from hashmark.operators.joins import join_dimension, salted_join
from hashmark.operators.picking import top_per_group
from hashmark.operators.shaping import union_all
from hashmark.scratch import materialize

TOP_PAIRS = 100

# No real lineup exceeds this size. Oversized lineups are matched against candidate pairs instead
# of being exploded into all of their pairs.
MAX_LINEUP_SIZE = 32

_LINEUP_KEYS = ["league_id", "week", "entry_no", "season"]
_PLAYER_SEASON_KEYS = ["player_id", "season"]
_PAIR_KEYS = ["player_a", "player_b", "season"]


def _count_pairs(starters: DataFrame, players: DataFrame) -> DataFrame:
    """Count the ``lineups`` containing each pair of ``players``, exploding duplicate lineups once."""
    lineup_counts = (
        join_dimension(
            starters,
            players.select(*_PLAYER_SEASON_KEYS),
            _PLAYER_SEASON_KEYS,
            "left_semi",
        )
        .groupBy(*_LINEUP_KEYS)
        .agg(expr("sort_array(collect_list(player_id)) AS core"))
        .filter("size(core) >= 2")
        .groupBy("season", "core")
        .count()
    )
    return (
        lineup_counts.selectExpr("*", "posexplode(core) AS (index, player_a)")
        .selectExpr("*", "explode(slice(core, index + 2, size(core))) AS player_b")
        .groupBy(*_PAIR_KEYS)
        .agg(expr("sum(count) AS lineups"))
    )


def _select_top_pairs(pairs: DataFrame, count: int) -> DataFrame:
    order_by = [desc("lineups"), "player_a", "player_b"]
    ranked = top_per_group(pairs, ["season"], order_by, count, "pair_rank")
    return ranked.select("season", "pair_rank", "player_a", "player_b", "lineups")


def _filter_by_min_support(players: DataFrame, thresholds: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one threshold per season.
    return players.join(broadcast(thresholds), "season", "left").filter(
        "count >= coalesce(bar, 0)"
    )


def _compute_pair_lower_bounds(oversized_starters: DataFrame, count: int) -> DataFrame:
    """Compute lower bounds by pairing each oversized lineup's top player with the next most frequent."""
    top_players = top_per_group(
        oversized_starters,
        _LINEUP_KEYS,
        [desc("count"), "player_id"],
        count + 1,
        "place",
    )
    first_player = min_by("player_id", "place").over(Window.partitionBy(*_LINEUP_KEYS))
    pair_exprs = [
        "least(first, player_id) AS player_a",
        "greatest(first, player_id) AS player_b",
    ]
    pairs = (
        top_players.withColumn("first", first_player)
        .filter("place > 1")
        .selectExpr("season", *pair_exprs)
    )
    return pairs.groupBy(*_PAIR_KEYS).agg(expr("count(*) AS lineups"))


def _add_oversized_lineup_counts(
    pairs: DataFrame, oversized_starters: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Add occurrences in oversized lineups to the pair counts.

    A new candidate pair is generated only if both players exceed the support threshold in oversized
    lineups alone, or meet it and would win the tiebreak. A single lineup therefore generates about
    as many pairs as it has players.
    """

    def select_player_as(df: DataFrame, name: str) -> DataFrame:
        return df.select(*_LINEUP_KEYS, col("player_id").alias(name))

    frequent = _filter_by_min_support(oversized_starters, thresholds)
    above_threshold = frequent.filter("bar IS NULL OR count > bar")
    new_pairs = union_all(
        salted_join(
            select_player_as(a, "player_a"),
            select_player_as(b, "player_b"),
            _LINEUP_KEYS,
            "player_a",
        )
        for a, b in (
            (above_threshold, above_threshold),
            (frequent.filter("player_id <= bar_player"), frequent),
        )
    ).filter("player_a < player_b")
    candidates = (
        pairs.select(*_PAIR_KEYS).union(new_pairs.select(*_PAIR_KEYS)).distinct()
    )
    occurrences = (
        candidates.join(
            select_player_as(oversized_starters, "player_a"), ["player_a", "season"]
        )
        .join(
            select_player_as(oversized_starters, "player_b"),
            ["player_b", *_LINEUP_KEYS],
        )
        .selectExpr(*_PAIR_KEYS, "1L AS lineups")
    )
    return (
        pairs.unionByName(occurrences)
        .groupBy(*_PAIR_KEYS)
        .agg(expr("sum(lineups) AS lineups"))
    )


def find_top_starter_pairs(rosters: DataFrame, count: int = TOP_PAIRS) -> DataFrame:
    """Return the ``count`` player pairs started together in the most ``lineups``, per season."""
    lineups = materialize(
        rosters.select(*_LINEUP_KEYS, distinct_player_ids("starters").alias("starters"))
    )
    is_oversized = f"size(starters) > {MAX_LINEUP_SIZE}"

    def explode_starters(condition: str = "true") -> DataFrame:
        return lineups.filter(condition).selectExpr(
            *_LINEUP_KEYS, "explode(starters) AS player_id"
        )

    player_counts = materialize(
        explode_starters().groupBy(*_PLAYER_SEASON_KEYS).count()
    )
    oversized = explode_starters(is_oversized)
    oversized_starters = materialize(
        join_dimension(
            oversized,
            oversized.groupBy(*_PLAYER_SEASON_KEYS).count(),
            _PLAYER_SEASON_KEYS,
        )
    )
    top_players = top_per_group(
        player_counts, ["season"], [desc("count"), "player_id"], count, "place"
    )
    seed_pairs = _count_pairs(explode_starters(), top_players).unionByName(
        _compute_pair_lower_bounds(oversized_starters, count)
    )
    lower_bounds = seed_pairs.groupBy(*_PAIR_KEYS).agg(expr("max(lineups) AS lineups"))
    cutoff_pairs = _select_top_pairs(lower_bounds, count).filter(f"pair_rank = {count}")
    thresholds = materialize(
        cutoff_pairs.selectExpr("season", "lineups AS bar", "player_a AS bar_player")
    )

    pairs = _count_pairs(
        explode_starters(f"NOT {is_oversized}"),
        _filter_by_min_support(player_counts, thresholds),
    )
    return _select_top_pairs(
        _add_oversized_lineup_counts(pairs, oversized_starters, thresholds), count
    )
