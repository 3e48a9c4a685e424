"""Match average draft position (ADP) entries to players and compare ADP with player value."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, upper

from hashmark.functions.points import DECIMALS, value_vs_adp
from hashmark.functions.sql import quote
from hashmark.operators.joins import join_null_safe, join_dimension
from hashmark.operators.medians import median_and_distinct
from hashmark.operators.ordering import (
    has_large_group,
    add_running_aggregates,
    rank_rows,
    range_partition_groups,
)
from hashmark.operators.shaping import require_columns
from hashmark.rules import DEFAULT_TEAMS
from hashmark.scratch import materialize

# Keys of a draft market, and of one player's ADP time series within it.
MARKET_KEYS = ("season", "source", "teams")
SERIES_KEYS = (*MARKET_KEYS, "full_name")


def match_players(
    entries: DataFrame, crosswalk: DataFrame, *, by_position: bool = False
) -> DataFrame:
    """Add ``player_id`` by exact name, returning one row per match and dropping unmatched names.

    With ``by_position``, upper-cased positions must also match, which resolves most ambiguous names.
    """
    join_keys = ["season", "full_name", *(["_position"] if by_position else [])]
    position_expr = "upper(position) AS _position"
    players = crosswalk.selectExpr(
        "season", "full_name", position_expr, "sleeper_id AS player_id"
    )
    return (
        entries.selectExpr("*", position_expr)
        .join(players, join_keys)
        .drop("_position")
    )


def attach_matching_player_ids(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``player_ids``, a sorted and possibly empty array of the season's exact name matches."""
    join_keys = ["full_name", "season"]
    ids_by_name = (
        crosswalk.filter("full_name IS NOT NULL")
        .groupBy(*join_keys)
        .agg(collect_set("sleeper_id"))
    )
    joined = join_dimension(
        entries, ids_by_name.toDF(*join_keys, "player_ids"), join_keys
    )
    return joined.selectExpr(
        *entries.columns, "sort_array(coalesce(player_ids, array())) AS player_ids"
    )


def find_adp_columns(columns: list[str]) -> tuple[str | None, str | None]:
    """Return the names of the ADP and standard deviation columns, each None if not found."""
    adp_candidates = [
        name
        for name in columns
        if "adp" in name.lower() and name.lower() != "adp_stdev"
    ]
    adp_column = "adp" if "adp" in columns else next(iter(adp_candidates), None)
    stdev_candidates = [
        name
        for name in columns
        if name != adp_column and re.search("std|dev", name.lower())
    ]
    return adp_column, (
        "adp_stdev" if "adp_stdev" in columns else next(iter(stdev_candidates), None)
    )


def attach_adp(
    valuations: DataFrame,
    market: DataFrame,
    *,
    adp_column: str | None = None,
    stdev_column: str | None = None,
) -> DataFrame:
    """Add ``adp``, ``adp_stdev`` and ``value_vs_adp`` from any ADP table keyed by ``player_id``.

    Unspecified columns are detected by ``find_adp_columns`` and are null if not found. The left
    join returns one row per matching market row, or one with nulls for an unmatched player.
    ``season`` is also a join key if both tables have it.
    """
    require_columns(market, ["player_id"], "the ADP table")
    detected_adp, detected_stdev = find_adp_columns(market.columns)
    source_columns = {
        "adp": adp_column or detected_adp,
        "adp_stdev": stdev_column or detected_stdev,
    }
    adp_exprs = [
        f"nanvl(try_cast({quote(source) if source else 'NULL'} AS double), NULL) AS {name}"
        for name, source in source_columns.items()
    ]
    by_season = "season" in market.columns and "season" in valuations.columns
    join_keys = ["season", "player_id"] if by_season else ["player_id"]
    with_adp = valuations.join(
        market.selectExpr(*join_keys, *adp_exprs), join_keys, "left"
    )
    return with_adp.withColumn("value_vs_adp", value_vs_adp("vor", "adp"))


def compute_consensus_adp(adp: DataFrame) -> DataFrame:
    """Compute the mean and sample standard deviation of positive ADPs per season and player."""
    by_player = adp.filter("adp > 0").groupBy("season", "player_id")
    return by_player.agg(
        expr("avg(adp) AS adp_mean"), expr("stddev_samp(adp) AS std_dev")
    )


def build_match_report(entries: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Count entries by exact name match outcome, per season and source."""
    name_keys = ["season", "full_name"]
    name_position_keys = ["season", "full_name", "position"]
    players = crosswalk.withColumn("position", upper("position"))
    name_counts = players.groupBy(*name_keys).agg(
        expr("count(DISTINCT sleeper_id) AS candidates")
    )
    name_position_counts = players.groupBy(*name_position_keys).agg(
        expr("count(DISTINCT sleeper_id) AS at_position")
    )
    outcomes = {
        "entries": "true",
        "unnamed": "full_name IS NULL",
        "unmatched": "full_name IS NOT NULL AND candidates IS NULL",
        "matched": "candidates = 1",
        "ambiguous": "candidates > 1",
        "settled_by_position": "candidates > 1 AND at_position = 1",
    }
    count_exprs = [
        expr(f"sum(if({condition}, count, 0)) AS {label}")
        for label, condition in outcomes.items()
    ]
    return (
        entries.withColumn("position", upper("position"))
        .groupBy("source", *name_position_keys)
        .count()
        .join(name_counts, name_keys, "left")
        .join(name_position_counts, name_position_keys, "left")
        .groupBy("season", "source")
        .agg(*count_exprs)
    )


def quotes(entries: DataFrame) -> DataFrame:
    """Return the lowest positive ADP per series and payload. ``teams`` is 0 if the feed omits it."""
    valid_entries = entries.filter("full_name IS NOT NULL AND adp > 0").fillna(
        {"teams": 0}
    )
    return valid_entries.groupBy(*SERIES_KEYS, "seq").agg(expr("min(adp) AS adp"))


def compute_adp_movement(adp_quotes: DataFrame) -> DataFrame:
    """Compute the ADP rise of each series with at least two quotes, and rank it in its market."""
    series = adp_quotes.groupBy(*SERIES_KEYS).agg(
        expr("int(count(*)) AS quotes"),
        expr("min_by(adp, seq) AS first_adp"),
        expr("max_by(adp, seq) AS last_adp"),
        expr("min(adp) AS best_adp"),
    )
    rise_expr = f"round(first_adp - last_adp, {DECIMALS}) AS rise"
    movement = materialize(series.filter("quotes >= 2").selectExpr("*", rise_expr))
    return rank_rows(movement, MARKET_KEYS, "rise", "rise_rank", spread_by="full_name")


def detect_adp_shifts(
    adp_quotes: DataFrame, min_shift: float = DEFAULT_TEAMS
) -> DataFrame:
    """Return quotes at least ``min_shift`` picks (default: one round) from the previous quote."""
    sliced = range_partition_groups(adp_quotes, SERIES_KEYS, ["seq"])
    with_previous = add_running_aggregates(
        sliced, SERIES_KEYS, "seq", before={"previous": ("max", "struct(seq, adp)")}
    )
    return with_previous.selectExpr(
        *SERIES_KEYS,
        "seq",
        "previous.adp AS previous_adp",
        "adp",
        f"round(adp - previous.adp, {DECIMALS}) AS shift",
    ).filter(f"abs(shift) >= {min_shift}")


def drafted_values(valuations: DataFrame, adp: DataFrame) -> DataFrame:
    """Join player-seasons with a ``vor`` to their ``pick``, the lowest positive ADP in any market."""
    picks = (
        adp.filter("adp > 0")
        .groupBy("season", "player_id")
        .agg(expr("min(adp) AS pick"))
    )
    values = valuations.filter("vor IS NOT NULL").select(
        "season", "player_id", "position", "vor"
    )
    return values.join(picks, ["season", "player_id"])


def compute_round_returns(drafted: DataFrame, teams: int = DEFAULT_TEAMS) -> DataFrame:
    """Aggregate ``vor`` per season and draft round, by position and for ``ALL`` positions."""
    picks = materialize(drafted).selectExpr(
        "* EXCEPT (position)",
        f"try_cast(ceil(pick / {teams}) AS int) AS draft_round",
        "explode(array(position, 'ALL')) AS position",
    )
    group_keys = ["season", "draft_round", "position"]
    round_stats = picks.groupBy(*group_keys).agg(
        expr("count(*) AS players"),
        expr("avg(vor) AS mean_vor"),
        expr("median(vor) AS median_vor"),
        expr("avg(int(vor > 0)) AS hit_rate"),
        expr("min_by(player_id, struct(0 - vor, player_id)) AS best_player_id"),
    )
    if not has_large_group(picks, group_keys):
        return round_stats
    medians = median_and_distinct(picks, group_keys, col("vor")).withColumnRenamed(
        "median", "median_vor"
    )
    return join_null_safe(
        round_stats.drop("median_vor"), medians, group_keys, "inner"
    ).select(round_stats.columns)
