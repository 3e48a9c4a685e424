"""Data quality checks on the inputs, for diagnosing missing players and changed totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from hashmark.functions.ids import normalize_id
from hashmark.functions.points import DECIMALS, weighted_points
from hashmark.operators.joins import join_dimension
from hashmark.operators.ordering import add_running_aggregates, range_partition_groups
from hashmark.operators.picking import top_per_group
from hashmark.operators.shaping import union_all
from hashmark.rules import HALF_PPR, STATS
from hashmark.scratch import materialize

PREVIEW_ROWS = 10

# Number of salt buckets for a stat line's versions, one for each bit of a bigint mask.
VERSION_SALT_BUCKETS = 64

# Roster conflict kind -> (subject column, value column). Each subject should have one value per season.
CONFLICT_KINDS = {
    "split_player": ("gsis_id", "sleeper_id"),
    "shared_host_id": ("sleeper_id", "gsis_id"),
    "namesake": ("full_name", "sleeper_id"),
    "position": ("sleeper_id", "position"),
}


def weekly_profile(scored: DataFrame) -> DataFrame:
    """Profile a scored weekly table in one row: row count, seasons, player count and points range."""
    player_seasons = scored.groupBy("season", "player_id").agg(
        expr("count(*) AS lines"),
        expr("min(fantasy_pts) AS low"),
        expr("max(fantasy_pts) AS high"),
    )
    return player_seasons.selectExpr(
        "coalesce(sum(lines), 0) AS row_count",
        "sort_array(collect_set(season)) AS seasons",
        "count(DISTINCT player_id) AS players",
        "min(low) AS min_pts",
        "max(high) AS max_pts",
    )


def _combine_id_sources(stat_ids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the distinct raw ids per season, with a normalised ``id`` and a flag per source."""
    tagged_ids = union_all(
        df.selectExpr("season", "gsis_id", f"{in_stats} AS in_stats")
        for df, in_stats in ((stat_ids, True), (crosswalk, False))
    )
    return (
        tagged_ids.groupBy(expr("smallint(season) AS season"), "gsis_id")
        .agg(
            expr("any(in_stats) AS in_stats"), expr("any(NOT in_stats) AS in_crosswalk")
        )
        .withColumn("id", normalize_id("gsis_id"))
    )


def id_overlap(stat_ids: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count the distinct ids per season in the stats, in the crosswalk and in both.

    ``stat_ids`` has ``season`` and the raw ``gsis_id``. ``common_ids_raw`` counts the ids that
    match without normalisation.
    """
    ids = (
        _combine_id_sources(stat_ids, crosswalk)
        .groupBy("season", "id")
        .agg(
            expr("any(in_stats) AS in_stats"),
            expr("any(in_crosswalk) AS in_crosswalk"),
            expr(
                "count_if(in_stats AND in_crosswalk AND id IS NOT NULL) AS common_spellings"
            ),
        )
    )
    return ids.groupBy("season").agg(
        expr("count(id) FILTER (WHERE in_stats) AS stats_ids"),
        expr("count(id) FILTER (WHERE in_crosswalk) AS crosswalk_ids"),
        expr("count(id) FILTER (WHERE in_stats AND in_crosswalk) AS common_ids"),
        expr("sum(common_spellings) AS common_ids_raw"),
    )


def build_previews(
    scored: DataFrame,
    stat_ids: DataFrame,
    crosswalk: DataFrame,
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return each season's first scored rows and its lowest ids in the stats and the crosswalk."""
    lines = scored.selectExpr(
        "season", "'scored' AS preview", "player_id AS id", "week", "fantasy_pts", "seq"
    )
    labels_sql = (
        "array(if(in_stats, 'stats_ids', NULL), if(in_crosswalk, 'roster_ids', NULL))"
    )
    ids = (
        _combine_id_sources(stat_ids, crosswalk)
        .filter("gsis_id IS NOT NULL")
        .selectExpr("season", f"explode(array_compact({labels_sql})) AS preview", "id")
        .distinct()
    )
    order_by = [asc_nulls_last("id"), "week", "seq"]
    previews = top_per_group(
        union_all([lines, ids]), ["season", "preview"], order_by, limit, "row_no"
    )
    return previews.select("season", "preview", "row_no", "id", "week", "fantasy_pts")


def find_roster_conflicts(listings: DataFrame) -> DataFrame:
    """Find conflicting ids, names and positions in each season's listings, with their variants."""
    stack_args = ", ".join(
        f"'{kind}', {subject}, {value}"
        for kind, (subject, value) in CONFLICT_KINDS.items()
    )
    return (
        listings.withColumn("gsis_id", normalize_id("gsis_id"))
        .selectExpr(
            "season",
            f"stack({len(CONFLICT_KINDS)}, {stack_args}) AS (kind, subject, value)",
        )
        .filter("subject IS NOT NULL AND value IS NOT NULL")
        .groupBy("season", "kind", "subject")
        .agg(
            expr("sort_array(collect_set(value)) AS variants"),
            expr("count(*) AS listings"),
        )
        .filter("size(variants) >= 2")
    )


def _filter_revised_lines(lines: DataFrame, line_keys: list[str]) -> DataFrame:
    """Return all rows of the stat lines that have multiple versions.

    The join key is salted to spread a frequently re-sent line over many tasks. Each line's key is
    replicated only to the salt buckets that contain its rows.
    """
    salted = lines.withColumn("share", expr(f"pmod(hash(seq), {VERSION_SALT_BUCKETS})"))
    revised = (
        salted.groupBy(*line_keys)
        .agg(
            expr("min(seq) < max(seq) AS revised"),
            expr("bit_or(shiftleft(1L, share)) AS shares"),
        )
        .filter("revised")
        .withColumn("share", expr(f"explode(sequence(0, {VERSION_SALT_BUCKETS - 1}))"))
        .filter("bit_get(shares, share) = 1")
    )
    join_keys = [*line_keys, "share"]
    return join_dimension(
        salted, revised.select(*join_keys), join_keys, "left_semi"
    ).drop("share")


def audit_revisions(lines: DataFrame) -> DataFrame:
    """Summarise changes and out-of-order arrivals for each player-week with multiple versions.

    ``lines`` holds every version with its ``landed_at``. A version is stale if a newer one landed
    before it. Most lines have a single version and are filtered out before sorting.
    """
    line_keys = ["gsis_id", "season", "week"]
    versions = materialize(
        _filter_revised_lines(lines.filter("gsis_id IS NOT NULL"), line_keys)
        .distinct()
        .withColumn("pts", weighted_points(HALF_PPR))
        .selectExpr(
            *line_keys,
            "seq",
            "landed_at",
            "pts",
            f"struct({', '.join(STATS)}) AS stats",
        )
    )
    with_running_aggs = add_running_aggregates(
        range_partition_groups(versions, line_keys, ["seq"]),
        line_keys,
        "seq",
        before={"previous": ("max", "struct(seq, stats)")},
        after={"newer_landed_at": ("min", "landed_at")},
    )
    return with_running_aggs.groupBy(*line_keys).agg(
        expr("count(*) AS versions"),
        expr("count_if(previous.stats != stats) AS changes"),
        expr(f"round(min_by(pts, seq), {DECIMALS}) AS first_pts"),
        expr(f"round(max_by(pts, seq), {DECIMALS}) AS last_pts"),
        expr("count_if(landed_at > newer_landed_at) AS stale_arrivals"),
    )
