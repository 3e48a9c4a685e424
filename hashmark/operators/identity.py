"""Player identity resolution across the statistics feed, the league host and the projection feed.

Everything downstream uses the host's id as ``player_id``. Each lookup table here has one row per
join key, so lookups never add or drop rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions.ids import normalize_id
from hashmark.operators.graphs import connected_components
from hashmark.operators.joins import join_dimension, hint_shuffle_join
from hashmark.operators.picking import first_per_key

# Placeholder for names missing from the player directory.
MISSING_NAME = "\N{EN DASH}"


def build_crosswalk(listings: DataFrame) -> DataFrame:
    """Keep the first listing that has both ids for each season and raw statistics id."""
    complete_listings = listings.filter(
        "gsis_id IS NOT NULL AND sleeper_id IS NOT NULL"
    )
    return first_per_key(complete_listings, ["season", "gsis_id"])


def get_host_ids(crosswalk: DataFrame) -> DataFrame:
    """Map each season and normalised statistics id (``line_id``) to the host's ``player_id``."""
    normalized_ids = crosswalk.select(
        "season",
        normalize_id("gsis_id").alias("line_id"),
        expr("sleeper_id AS player_id"),
        "seq",
    )
    return first_per_key(normalized_ids, ["line_id", "season"]).drop("seq")


def attach_host_ids(
    stat_lines: DataFrame, crosswalk: DataFrame, *, with_position: bool = False
) -> DataFrame:
    """Add ``player_id`` to stat lines, null where the season's crosswalk has no match.

    ``with_position`` also adds ``position`` as ``attach_position`` would, without a second shuffle
    of the stat lines.
    """
    id_lookup = (
        attach_position(get_host_ids(crosswalk), crosswalk)
        if with_position
        else get_host_ids(crosswalk)
    )
    return hint_shuffle_join(stat_lines).join(id_lookup, ["line_id", "season"], "left")


def get_host_players(crosswalk: DataFrame) -> DataFrame:
    """Return the first crosswalk row's ``player_name`` and ``position`` per season and host id."""
    players = crosswalk.selectExpr(
        "season",
        "sleeper_id AS player_id",
        "full_name AS player_name",
        "position",
        "seq",
    )
    return first_per_key(players, ["season", "player_id"]).drop("seq")


def attach_position(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add each player's ``position`` in the row's season."""
    return join_dimension(
        df, get_host_players(crosswalk).drop("player_name"), ["season", "player_id"]
    )


def attach_names(df: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add each player's ``player_name`` in the row's season."""
    return join_dimension(
        df, get_host_players(crosswalk).drop("position"), ["season", "player_id"]
    )


def attach_directory(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add ``full_name`` and ``team``, using the entry with the lowest feed id for each host id."""
    entries = directory.filter("sleeper_id IS NOT NULL").selectExpr(
        "sleeper_id AS player_id", "full_name", "team", "tank_id"
    )
    deduplicated = first_per_key(entries, ["player_id"], ["tank_id"]).drop("tank_id")
    return df.join(deduplicated, "player_id", "left").fillna(
        {"full_name": MISSING_NAME}
    )


def build_identity_clusters(listings: DataFrame, club_listings: DataFrame) -> DataFrame:
    """Cluster ids that are linked, directly or transitively, by roster rows or club entries.

    A valid cluster has at most one id per source. Any other is flagged as ``conflicted``, meaning
    that an incorrectly shared id has linked two different players.
    """
    host_node_sql = "concat('host:', nullif(sleeper_id, '')) AS b"
    roster_edges = listings.withColumn("gsis_id", normalize_id("gsis_id")).selectExpr(
        "concat('stats:', nullif(gsis_id, '')) AS a", host_node_sql
    )
    club_edges = club_listings.selectExpr(
        "concat('feed:', player_id) AS a", host_node_sql
    )
    nodes = connected_components(roster_edges.unionByName(club_edges))
    clusters = nodes.groupBy("component").agg(
        expr("min(node) AS identity_id"),
        expr("count(*) AS size"),
        expr(
            "size(collect_set(substring_index(node, ':', 1))) < count(*) AS conflicted"
        ),
    )
    return join_dimension(nodes, clusters, ["component"]).drop("component")
