"""Change tracking: player team history, league lineage and valuation diffs between refreshes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.operators.graphs import find_roots
from hashmark.operators.joins import join_dimension
from hashmark.operators.ordering import add_running_aggregates, range_partition_groups
from hashmark.operators.shaping import flatten_structs
from hashmark.scratch import materialize


def team_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new version when a player's team or position changes."""
    player_keys = ["player_id"]
    with_previous = add_running_aggregates(
        range_partition_groups(observations, player_keys, ["seq"]),
        player_keys,
        "seq",
        before={"previous": ("max", "struct(seq, team, pos)")},
        after={"later": ("sum", "1")},
    )
    is_new_version = (
        "previous IS NULL OR NOT (previous.team <=> team AND previous.pos <=> pos)"
    )
    versions = add_running_aggregates(
        with_previous.filter(is_new_version).drop("previous"),
        player_keys,
        "seq",
        before={"earlier_versions": ("sum", "1")},
        after={"next": ("min", "struct(seq, later)")},
    )
    return versions.selectExpr(
        "player_id",
        "int(earlier_versions + 1) AS version_no",
        "team",
        "pos",
        "seq AS from_seq",
        "next.seq AS to_seq",
        "int(later - coalesce(next.later, -1)) AS sightings",
    )


def league_lineage(leagues: DataFrame) -> DataFrame:
    """Return each league's parent, its root league and the number of leagues sharing that root.

    A parent link is valid only if it references a known league from an earlier season, which
    prevents cycles.
    """
    league_seasons = materialize(
        leagues.select("league_id", "season", "previous_league_id")
    )
    parent_lookup = league_seasons.selectExpr(
        "league_id AS previous_league_id", "season AS previous_season"
    )
    with_parents = join_dimension(
        league_seasons, parent_lookup, ["previous_league_id"]
    ).selectExpr(
        "league_id",
        "season",
        "if(previous_season < season, previous_league_id, NULL) AS parent_id",
    )
    roots = find_roots(
        with_parents.selectExpr("league_id AS node", "parent_id AS parent")
    )
    with_roots = with_parents.join(
        roots.toDF("league_id", "root_id", "depth"), "league_id"
    )
    family_stats = with_roots.groupBy("root_id").agg(
        expr("min(season) AS first_season"), expr("count(*) AS family_size")
    )
    return join_dimension(with_roots, family_stats, ["root_id"]).select(
        "league_id",
        "season",
        "parent_id",
        "root_id",
        "first_season",
        "depth",
        "family_size",
    )


def diff_valuations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the player-seasons in ``after`` that are new or have changed points, value or tier."""

    def pack_metrics(valuations: DataFrame, alias: str) -> DataFrame:
        metrics_sql = f"struct(fantasy_pts_season AS pts, vor, tier) AS {alias}"
        return valuations.selectExpr("season", "player_id", metrics_sql)

    changes = (
        pack_metrics(after, "new")
        .join(pack_metrics(before, "old"), ["season", "player_id"], "left")
        .filter("NOT old <=> new")
        .withColumn("change", expr("if(old IS NULL, 'insert', 'update')"))
    )
    metric_cols = [
        f"{prefix}_{metric}"
        for metric in ("pts", "vor", "tier")
        for prefix in ("old", "new")
    ]
    return flatten_structs(changes).select(
        "season", "player_id", "change", *metric_cols
    )
