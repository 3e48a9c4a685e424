"""Ranked player boards. Every sort order ends in a unique key, so rankings are deterministic."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc_nulls_last, expr

from hashmark.functions.points import round_tenths, round_float_noise, value_vs_adp
from hashmark.operators.identity import attach_names
from hashmark.operators.joins import join_dimension
from hashmark.operators.ordering import add_row_number
from hashmark.operators.picking import top_per_group
from hashmark.operators.scoring import score_formats
from hashmark.operators.valuation import WEEKLY_PROJECTIONS, value_over_replacement
from hashmark.rules import BOARD_LENGTH, DEFAULT_TEAMS, UNDRAFTED_POSITIONS

PLAYER_COLUMNS = (
    "season",
    "player_id",
    "position",
    "fantasy_pts_season",
    "vor",
    "tier",
)
DRAFT_COLUMNS = (
    "board_rank",
    "player_id",
    "player_name",
    "position",
    "fantasy_pts_season",
    "vor",
    "tier",
    "adp",
    "value_vs_adp",
)
WEEK_KEYS = ("season", "week")


def value_order(*tie_breakers: Column | str) -> list[Column | str]:
    """Return sort keys for best tier, then highest value, with nulls last."""
    return [asc_nulls_last("tier"), desc_nulls_last("vor"), *tie_breakers]


def draft_order() -> list[Column | str]:
    """Return sort keys for best tier, then highest value vs. ADP, then most points, nulls last."""
    return [
        asc_nulls_last("tier"),
        desc_nulls_last("value_vs_adp"),
        desc_nulls_last("fantasy_pts_season"),
        "player_id",
        asc_nulls_last("adp"),
    ]


def exclude_positions(
    players: DataFrame, positions: Collection[str] = UNDRAFTED_POSITIONS
) -> DataFrame:
    """Filter out the given positions, keeping players with a null position."""
    position = col("position")
    return players.filter(position.isNull() | ~position.isin(*positions))


def build_draft_boards(
    valuations: DataFrame,
    adp: DataFrame,
    crosswalk: DataFrame,
    markets: DataFrame | None = None,
    board_length: int = BOARD_LENGTH,
) -> DataFrame:
    """Build each season's draft board. A player appears once per ADP row, or once without ADP.

    For multiple boards per season, list them in ``markets`` by season and any other columns of
    ``adp``, such as ``file_id``. An ADP can only improve a player's rank, so a player without one
    qualifies only if they also make the season's board ranked without ADP. Each board therefore
    ranks only its own ADP rows and that shortlist, rather than all players.
    """
    board_keys = ["season"] if markets is None else markets.columns
    players = exclude_positions(valuations).select(*PLAYER_COLUMNS)
    board_adp = adp.select(*board_keys, "player_id", "adp")
    with_adp = join_dimension(board_adp, players, ["season", "player_id"], "inner")
    with_adp = with_adp.withColumn("value_vs_adp", value_vs_adp("vor", "adp"))

    with_null_adp = players.selectExpr(
        "*", "double(NULL) AS adp", "double(NULL) AS value_vs_adp"
    )
    shortlist = top_per_group(
        with_null_adp, ["season"], draft_order(), board_length, "place"
    ).drop("place")
    if markets is not None:
        # Safe to broadcast: at most ``board_length`` rows per season.
        shortlist = markets.join(broadcast(shortlist), "season")
    missing_adp = shortlist.join(
        board_adp.drop("adp").distinct(), ["player_id", *board_keys], "left_anti"
    )

    ranked = top_per_group(
        with_adp.unionByName(missing_adp),
        board_keys,
        draft_order(),
        board_length,
        "board_rank",
    )
    return attach_names(ranked, crosswalk).select(*board_keys, *DRAFT_COLUMNS)


def weekly_boards(
    projections: DataFrame, teams: int = DEFAULT_TEAMS, board_length: int | None = None
) -> DataFrame:
    """Value each week's projections and add ``board_rank``, limited to ``board_length`` if set."""
    valuations = value_over_replacement(projections, WEEKLY_PROJECTIONS, teams=teams)
    sort_keys = value_order("page", "entry_no")
    if board_length is None:
        return add_row_number(valuations, WEEK_KEYS, sort_keys, "board_rank")
    return top_per_group(valuations, WEEK_KEYS, sort_keys, board_length, "board_rank")


def build_weekly_boards_by_format(
    projected_stats: DataFrame,
    formats: Mapping[str, Mapping[str, float]],
    board_length: int = BOARD_LENGTH,
) -> DataFrame:
    """Rank each week's top players under every scoring format, using their projected stats."""
    basis = replace(WEEKLY_PROJECTIONS, rounded=True).within("format_name")
    scored = score_formats(projected_stats, formats)
    valuations = value_over_replacement(
        scored.withColumn("fantasy_pts", round_float_noise("fantasy_pts")), basis
    )
    ranked = top_per_group(
        valuations, basis.by, value_order(*basis.tie_break), board_length, "board_rank"
    )
    player_cols = ["player_id", "full_name", "position"]
    return ranked.select(
        *basis.by, "board_rank", *player_cols, "fantasy_pts", "vor", "tier"
    )


def to_start_sit_view(board: DataFrame) -> DataFrame:
    """Format a weekly board for managers, rounding points and value to one decimal place."""
    return board.select(
        *WEEK_KEYS,
        expr("int(board_rank) AS board_rank"),
        "player_id",
        "full_name",
        "position",
        round_tenths(col("fantasy_pts")).alias("pts"),
        round_tenths(col("vor")).alias("vor_f"),
        "tier",
    )


def to_compact_view(board: DataFrame) -> DataFrame:
    """Format a weekly board with the season valuation column names, without rounding."""
    points_sql = "fantasy_pts AS fantasy_pts_season"
    return board.selectExpr(
        *WEEK_KEYS, "board_rank", "full_name", "position", points_sql, "vor", "tier"
    )


def build_position_boards(valuations: DataFrame) -> DataFrame:
    """Add ``board_rank`` within each season in cheat sheet order: by position, tier and value."""
    sort_keys = [asc_nulls_last("position"), *value_order("player_id")]
    return add_row_number(valuations, ["season"], sort_keys, "board_rank")
