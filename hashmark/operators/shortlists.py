"""Find the top players per position under many rule sets, without scoring every player for each.

Rule sets whose nine weights have the same signs form a *family*. The family's minimum and maximum
weights bound each player's points under any of its rule sets, and players guaranteed to fall outside
the top k are pruned before scoring. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.points import row_weighted_points, season_points
from hashmark.operators.joins import join_dimension, salted_join
from hashmark.operators.picking import latest_per_key
from hashmark.operators.valuation import Basis, select_top_per_position
from hashmark.rules import STATS
from hashmark.scratch import materialize

# Rivals compared with each player, per shortlist slot. Rivals are the top players by lower bound.
RIVALS_PER_PLACE = 2

# Relative tolerance: a smaller margin may be lost when totals are cast to 32-bit floats.
NARROWING_ERROR = 1e-5


def _points_bound_sql(bound_func: str, stat_template: str = "{0}") -> str:
    """Build SQL for the ``least`` or ``greatest`` points possible within a family's weight ranges."""
    term = f"{bound_func}({stat_template} * {{0}}_range[0], {stat_template} * {{0}}_range[1])"
    return " + ".join(term.format(stat) for stat in STATS)


def _prune_by_bounds(
    player_bounds: DataFrame, basis: Basis, max_depth: int
) -> DataFrame:
    """Drop players whose upper bound is below the lower bound of ``depth`` others."""
    top_by_lower_bound = select_top_per_position(
        player_bounds, basis, max_depth
    ).filter("pool_rank <= depth")
    cutoffs = latest_per_key(top_by_lower_bound, basis.group, ["pool_rank"]).selectExpr(
        *basis.group, "sure_pts AS bar", "player_id AS bar_id"
    )
    meets_cutoff = "possible_pts > bar OR (possible_pts = bar AND player_id <= bar_id)"
    return join_dimension(
        player_bounds, cutoffs, basis.group, "inner", null_safe=True
    ).filter(meets_cutoff)


def _prune_dominated(
    player_bounds: DataFrame, basis: Basis, max_depth: int
) -> DataFrame:
    """Drop players outscored by at least ``depth`` rivals across the family's whole weight range."""
    top_by_lower_bound = select_top_per_position(
        player_bounds, basis, RIVALS_PER_PLACE * max_depth
    )
    rivals = top_by_lower_bound.filter(
        f"pool_rank <= {RIVALS_PER_PLACE} * depth"
    ).selectExpr(*basis.group, *[f"{stat} AS rival_{stat}" for stat in STATS])
    min_margin = _points_bound_sql("least", "(rival_{0} - {0})")
    tolerance = f"{NARROWING_ERROR} * (1 + greatest(abs(sure_pts), abs(possible_pts)))"
    player_keys = ["player_id", "season", "family"]
    dominated = (
        salted_join(player_bounds, rivals, basis.group, "player_id")
        .groupBy(*player_keys, "depth")
        .agg(expr(f"count_if({min_margin} > {tolerance}) AS beaten_by"))
        .filter("beaten_by >= depth")
    )
    return player_bounds.join(dominated, player_keys, "left_anti")


def build_shortlists(
    requests: DataFrame, stat_sums: DataFrame, strata: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top players for each row of ``requests``, with points and ``pool_rank``.

    Each request is for the top ``depth`` players at a ``position`` under a ``rule_set``, which
    identifies a ``season`` and ``weights``. ``stat_sums`` has season stat sums and positions, and
    ``strata`` lists any of its other columns to partition the ranking by. Both DataFrames are read
    multiple times.
    """
    max_depth, rule_set_count = requests.selectExpr(
        "greatest(max(depth), 1)", "approx_count_distinct(rule_set)"
    ).first()
    signs = ", ".join(f"int(signum(weights.{stat})) + 1" for stat in STATS)
    rule_sets = (
        requests.groupBy("rule_set", "season", "weights", "position")
        .agg(expr("max(depth) AS depth"))
        .withColumn("family", expr(f"int(concat({signs}))"))
    )
    family_keys = ["season", "family", "position"]
    weight_ranges = [
        expr(f"array(min(weights.{s}), max(weights.{s})) AS {s}_range") for s in STATS
    ]
    families = rule_sets.groupBy(*family_keys).agg(
        expr("max(depth) AS depth"), *weight_ranges
    )

    player_bounds = join_dimension(
        stat_sums, families, ["season", "position"], "inner", null_safe=True
    ).select(
        "*",
        season_points(expr(_points_bound_sql("least"))).alias("sure_pts"),
        season_points(expr(_points_bound_sql("greatest"))).alias("possible_pts"),
    )
    basis = Basis(by=("season", "family", *strata), points="sure_pts")
    candidates = _prune_by_bounds(player_bounds, basis, max_depth)
    # Dominance pruning is only worth its cost when there are more rule sets than rivals.
    if rule_set_count > RIVALS_PER_PLACE * max_depth:
        candidates = _prune_dominated(materialize(candidates), basis, max_depth)

    scored = (
        salted_join(
            rule_sets,
            candidates.select(*stat_sums.columns, "family"),
            family_keys,
            "rule_set",
        )
        .withColumn("fantasy_pts_season", season_points(row_weighted_points("weights")))
        .drop("season", "family", "weights", *STATS)
    )
    ranked = select_top_per_position(scored, Basis(by=("rule_set", *strata)), max_depth)
    top_players = ranked.filter("pool_rank <= depth").drop("depth")
    shortlists = join_dimension(
        top_players,
        requests.drop("weights"),
        ["rule_set", "position"],
        "inner",
        null_safe=True,
    )
    return shortlists.filter("pool_rank <= depth").drop("depth")
