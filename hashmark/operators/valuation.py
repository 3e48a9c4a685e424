"""Value over replacement (VOR) and tiers.

A league starts k players at a position: starters per team times teams. The next best player is
the replacement level, and a player's value is the points scored above it. That level depends only
on the top k + 1 rows, so a map-side top-k selects them and avoids a full sort of each position.

Most functions here read ``players`` twice, so pass a stored or checkpointed table.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, upper

from hashmark.functions.points import DECIMALS, season_points, weighted_points
from hashmark.functions.sql import literal, quote
from hashmark.operators.joins import join_dimension
from hashmark.operators.picking import top_per_group
from hashmark.operators.scoring import score_formats
from hashmark.operators.shaping import cross_join_settings, filter_by_values
from hashmark.rules import DEFAULT_STARTERS, DEFAULT_TEAMS, HALF_PPR, UNRANKED_TIER

# Scope columns whose cardinality is bounded by the calendar or settings, regardless of data volume.
BOUNDED_SCOPES = frozenset({"season", "week", "teams", "format_name"})


@dataclass(frozen=True)
class Tiering:
    """Settings for bucketing player values into tiers, where tier 1 is the best.

    ``quantile`` splits the players above replacement into ``ceil(1 / size)`` tiers by rank, and
    puts everyone else in tier 99. ``fixed`` uses buckets ``size`` points wide below replacement.
    A player with a null position gets a null tier.
    """

    method: str = "quantile"
    size: float = 0.2

    def __post_init__(self) -> None:
        if self.method not in ("quantile", "fixed"):
            raise ValueError(
                f"Unknown tier method {self.method!r}; use 'quantile' or 'fixed'"
            )
        if not self.size > 0:
            raise ValueError(f"The tier size must be positive, not {self.size}")

    def column(self) -> Column:
        """Build the tier expression from position, vor, position_rank and positive_count."""
        if self.method == "fixed":
            is_unranked = "vor IS NULL"
            tier_sql = f"least(floor(-vor / {literal(float(self.size))}), {2**31 - 1})"
        else:
            # Rank r of n gets ceil(num_tiers * (r - 1) / (n - 1)), using integer arithmetic. This
            # differs from ntile, which assigns the remainder to the first tiers.
            num_tiers = math.ceil(1 / self.size)
            is_unranked = "position_rank IS NULL"
            tier_sql = f"""if(positive_count < {max(num_tiers, 2)}, 1,
                ((position_rank - 1L) * {num_tiers} + positive_count - 2) div (positive_count - 1))"""
        return expr(
            f"""CASE WHEN position IS NULL THEN NULL WHEN {is_unranked} THEN {UNRANKED_TIER}
            ELSE int(greatest(1, {tier_sql})) END"""
        )


@dataclass(frozen=True)
class Basis:
    """The grouping, points and tie-break columns used to rank players.

    ``by`` lists the columns that partition the valuation, such as season and week. ``tie_break``
    must uniquely order players with equal points. ``rounded`` rounds the values to six decimals,
    for points stored as doubles.
    """

    by: tuple[str, ...] = ()
    points: str = "fantasy_pts_season"
    tie_break: tuple[str, ...] = ("player_id",)
    rounded: bool = False

    @property
    def group(self) -> list[str]:
        return [*self.by, "position"]

    def order(self) -> list[Column | str]:
        return [desc(self.points), *self.tie_break]

    def vor(self) -> str:
        difference = f"nanvl(double({quote(self.points)}), NULL) - replacement_pts"
        return f"round({difference}, {DECIMALS})" if self.rounded else difference

    def within(self, scope_col: str) -> "Basis":
        """Return a copy of this basis that also groups by ``scope_col``."""
        return replace(self, by=(scope_col, *self.by))


OVERALL = Basis()
SEASON_TOTALS = Basis(by=("season",))
WEEKLY_ACTUALS = Basis(by=("season", "week"), points="fantasy_pts", rounded=True)
WEEKLY_PROJECTIONS = Basis(
    ("season", "week"), "fantasy_pts", tie_break=("page", "entry_no")
)
FIVE_TIERS = Tiering()


def select_top_per_position(players: DataFrame, basis: Basis, depth: int) -> DataFrame:
    """Return the top ``depth`` scorers at each position, numbered in ``pool_rank``."""
    scorers = players.filter(f"nanvl(double({quote(basis.points)}), NULL) IS NOT NULL")
    return top_per_group(scorers, basis.group, basis.order(), depth, "pool_rank")


def value_shortlist(
    shortlist: DataFrame, basis: Basis, tiering: Tiering = FIVE_TIERS
) -> DataFrame:
    """Add VOR and tiers to the output of ``select_top_per_position``.

    Each row needs the league's starting ``slots``, and the shortlist must include the replacement
    player. Null slots give null values.
    """
    position_window = Window.partitionBy(*basis.group)
    replacement_sql = (
        f"min(CASE WHEN pool_rank <= slots + 1 THEN double({quote(basis.points)}) END)"
    )
    return (
        shortlist.withColumn(
            "replacement_pts", expr(replacement_sql).over(position_window)
        )
        .withColumn("vor", expr(basis.vor()))
        .withColumn(
            "positive_count",
            expr("count_if(vor > 0)").over(position_window).cast("int"),
        )
        .withColumn("position_rank", expr("CASE WHEN vor > 0 THEN pool_rank END"))
        .withColumn("tier", tiering.column())
    )


def build_starter_pool(
    players: DataFrame,
    basis: Basis = OVERALL,
    starters: Mapping[str, int] = DEFAULT_STARTERS,
    teams: int = DEFAULT_TEAMS,
) -> DataFrame:
    """Return each position's league-wide starters and next best player, ranked in ``pool_rank``.

    ``is_replacement`` marks the last row of a position. The keys of ``starters`` are upper-cased,
    the players' positions are not. This reads ``players`` only once.
    """
    if teams < 1:
        raise ValueError(f"A league needs at least one team, not {teams}")
    slots = {
        position.upper(): max(count, 0) * teams for position, count in starters.items()
    }
    when_clauses = "".join(
        f"WHEN {literal(position)} THEN {count} " for position, count in slots.items()
    )
    eligible_players = filter_by_values(players, position=slots)
    return (
        select_top_per_position(
            eligible_players, basis, max(slots.values(), default=0) + 1
        )
        .withColumn(
            "slots", expr(f"CASE position {when_clauses} END" if slots else "0")
        )
        .filter("pool_rank <= slots + 1")
        .withColumn(
            "last_rank", F.max("pool_rank").over(Window.partitionBy(*basis.group))
        )
        .selectExpr("* EXCEPT (last_rank)", "pool_rank = last_rank AS is_replacement")
    )


def value_over_replacement(
    players: DataFrame,
    basis: Basis = OVERALL,
    starters: Mapping[str, int] = DEFAULT_STARTERS,
    teams: int = DEFAULT_TEAMS,
    tiering: Tiering = FIVE_TIERS,
) -> DataFrame:
    """Add ``replacement_pts``, ``vor``, ``positive_count``, ``position_rank`` and ``tier``.

    ``positive_count`` counts the position's players above replacement, and ``position_rank`` ranks
    them. Positions missing from ``starters`` have null values. No rows are added or dropped.
    """
    player_key = f"struct({', '.join(map(quote, basis.tie_break))})"
    pool = value_shortlist(build_starter_pool(players, basis, starters, teams), basis)
    leader_sql = f"CASE WHEN vor > 0 THEN named_struct('rank', pool_rank, 'key', {player_key}) END"
    replacement_levels = pool.groupBy(*basis.group).agg(
        expr("min(replacement_pts) AS replacement_pts"),
        expr(f"sort_array(collect_list({leader_sql})).key AS leaders"),
    )
    base_df = players.drop(
        "replacement_pts", "vor", "positive_count", "position_rank", "tier"
    )
    if BOUNDED_SCOPES.issuperset(basis.by):
        # Safe to broadcast at any player count: one row of at most k keys per scope and configured position.
        with_levels = base_df.join(broadcast(replacement_levels), basis.group, "left")
    else:
        with_levels = join_dimension(base_df, replacement_levels, basis.group)
    return (
        with_levels.withColumn("vor", expr(basis.vor()))
        .selectExpr(
            "* EXCEPT (leaders)",
            "coalesce(array_size(leaders), 0) AS positive_count",
            f"CASE WHEN vor > 0 THEN int(array_position(leaders, {player_key})) END AS position_rank",
        )
        .withColumn("tier", tiering.column())
    )


def compute_replacement_levels(
    players: DataFrame,
    lineups: Mapping[str, Mapping[str, int]],
    league_sizes: Sequence[int] = (DEFAULT_TEAMS,),
    basis: Basis = OVERALL,
) -> DataFrame:
    """Compute the replacement level for every line-up, slot and league size from a single top-k.

    A pool too small to have a replacement player uses its lowest score. An empty pool gives null.
    """
    settings = [
        {
            "lineup_name": name,
            "slot": slot,
            "teams": teams,
            "slots": max(count, 0) * teams,
        }
        for name, starters in lineups.items()
        for slot, count in starters.items()
        for teams in league_sizes
    ]
    depth = max((setting["slots"] for setting in settings), default=0) + 1
    scores_sql = (
        f"sort_array(collect_list(double({quote(basis.points)})), false) AS scores"
    )
    top_scores = (
        select_top_per_position(players, basis, depth)
        .groupBy(*basis.group)
        .agg(expr(scores_sql))
    )
    pool_sizes = players.groupBy(*basis.group).count()
    scopes = pool_sizes.groupBy(*basis.by).count().drop("count")
    grid = cross_join_settings(
        scopes, settings, "lineup_name string, slot string, teams int, slots bigint"
    ).withColumn("position", upper("slot"))
    return (
        grid.join(pool_sizes, basis.group, "left")
        .join(top_scores, basis.group, "left")
        .selectExpr(
            *basis.by,
            "lineup_name",
            "slot",
            "teams",
            "position",
            "coalesce(count, 0) AS pool_size",
            "element_at(scores, int(least(slots + 1, array_size(scores)))) AS replacement_pts",
        )
    )


def value_by_format(
    stat_sums: DataFrame, formats: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Compute VOR per format from season stat sums; ``vor_shift`` is the gain over half-PPR."""
    half_ppr_totals = stat_sums.withColumn(
        "fantasy_pts_season", season_points(weighted_points(HALF_PPR))
    )
    baseline = value_over_replacement(half_ppr_totals, SEASON_TOTALS).withColumnRenamed(
        "vor", "base_vor"
    )
    rescored = score_formats(baseline, formats).withColumn(
        "fantasy_pts_season", season_points("fantasy_pts")
    )
    return value_over_replacement(
        rescored, SEASON_TOTALS.within("format_name")
    ).selectExpr(
        "format_name",
        "season",
        "player_id",
        "position",
        "fantasy_pts_season",
        "vor",
        "tier",
        "vor - base_vor AS vor_shift",
    )
