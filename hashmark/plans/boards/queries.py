"""Queries that produce draft, season and weekly boards."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import boards, ingest, user_files
from hashmark.operators.boards import (
    build_position_boards,
    to_compact_view,
    weekly_boards,
    build_weekly_boards_by_format,
)
from hashmark.operators.shaping import add_literals_and_select, union_all
from hashmark.operators.valuation import Tiering
from hashmark.plans.datasets import Datasets
from hashmark.rules import BOARD_LENGTH
from hashmark.scratch import materialize
from hashmark.sources.tables import TOTALS, VOR

COMMON_LEAGUE_SIZES = (12, 10)
COARSE_TIERS = Tiering("quantile", 0.3)


def _with_stored_values(spark: SparkSession, landing_dir: str) -> Datasets:
    data = Datasets(spark, landing_dir)
    data.store.write(VOR, data.season_values.select(*VOR.types))
    return data


def _union_common_size_boards(build_board: Callable[[int], DataFrame]) -> DataFrame:
    boards_by_size = {teams: build_board(teams) for teams in COMMON_LEAGUE_SIZES}
    return union_all(
        add_literals_and_select(
            board_df, {"teams": teams}, ["teams", *board_df.columns]
        )
        for teams, board_df in boards_by_size.items()
    )


def draft_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top 150 players per season, ranked by tier and value versus ADP."""
    data = _with_stored_values(spark, landing_dir)
    return boards.draft_board(data.landing, data.store)


def draft_board_from_file(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a draft board for each user-supplied ADP file, using it in place of market ADP."""
    data = _with_stored_values(spark, landing_dir)
    return user_files.draft_boards_from_landed_files(data.landing, data.store)


def weekly_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build the full start/sit board for each week from that week's projections."""
    data = Datasets(spark, landing_dir)
    return boards.weekly_board(data.landing, data.store)


def weekly_board_top(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top 150 projected players per week and common league size, without rounding."""
    data = Datasets(spark, landing_dir)
    projections_df = ingest.ingest_projections(data.landing, data.store)
    return _union_common_size_boards(
        lambda teams: to_compact_view(
            weekly_boards(projections_df, teams, BOARD_LENGTH)
        )
    )


def weekly_board_by_format(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the top 150 per week and scoring format, ignoring the feed's full-PPR points."""
    data = Datasets(spark, landing_dir)
    return build_weekly_boards_by_format(
        materialize(data.projected_stats), data.landing.scoring_formats()
    )


def season_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each player's season value, name and club for each common league size."""
    data = Datasets(spark, landing_dir)
    data.store.write(TOTALS, data.totals)
    return _union_common_size_boards(
        lambda teams: boards.season_board(data.landing, data.store, teams=teams)
    )


def position_board(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the full rankings per season and position, with fine and coarse tiers."""
    return build_position_boards(Datasets(spark, landing_dir).season_values).select(
        "season",
        "board_rank",
        "player_id",
        "position",
        "fantasy_pts_season",
        "vor",
        "tier",
        "positive_count",
        "position_rank",
        COARSE_TIERS.column().alias("coarse_tier"),
    )
