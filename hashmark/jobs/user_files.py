"""Validate user-supplied ADP files, landed or read from a path, and build draft boards from them.

These files are used instead of the market feeds, so this module never reads or writes stored ADP.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.errors import RejectedInputError
from hashmark.jobs.ingest import load_crosswalk
from hashmark.jobs.seasons import available_seasons
from hashmark.operators.boards import build_draft_boards
from hashmark.operators.market import attach_matching_player_ids, match_players
from hashmark.scratch import collect_small, materialize
from hashmark.sources import adp_files
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store
from hashmark.sources.tables import VOR

log = logging.getLogger(__name__)


def unusable_files(landing: Landing) -> DataFrame:
    """Return the landed ADP files that are rejected or unreadable, with the reason for each."""
    return adp_files.get_rejected_files(
        adp_files.validate_files(landing.documents("adp_files"))
    )


def validate_adp_files(files_df: DataFrame) -> DataFrame:
    """Validate ADP files, materialize the result and log one warning per rejection reason."""
    validated_df = materialize(adp_files.validate_files(files_df))
    rejected_df = adp_files.get_rejected_files(validated_df)
    reasons_df = rejected_df.groupBy("reason").agg(F.count("*"), F.min("file_name"))
    for reason, count, example in sorted(collect_small(reasons_df, "reasons")):
        log.warning(
            "%d ADP files are unusable (%s), for example %s", count, reason, example
        )
    return validated_df


def import_files(landing: Landing, files_df: DataFrame) -> DataFrame:
    """Return every record in the valid ADP files with its note and player ids matched by name."""
    entries_df = adp_files.explode_file_entries(validate_adp_files(files_df))
    records_df = entries_df.select(
        "file_id", "entry_no", "season", *adp_files.FIELDS, "note"
    )
    return attach_matching_player_ids(records_df, load_crosswalk(landing))


def import_path(landing: Landing, path: str, season: int) -> DataFrame:
    """Read an ADP file, or a directory of them, and match the records to player ids."""
    return import_files(landing, adp_files.read_adp_files(landing.spark, path, season))


def _build_draft_boards(
    landing: Landing, store: Store, validated_df: DataFrame
) -> DataFrame:
    usable_df = validated_df.filter("size(content) > 0")
    requested_seasons = [season for (season,) in store.partitions_of(VOR, usable_df)]
    seasons = available_seasons(store, VOR, requested_seasons)
    crosswalk_df = load_crosswalk(landing, seasons)
    adp_df = materialize(
        match_players(adp_files.explode_file_entries(usable_df), crosswalk_df)
    )
    files_df = usable_df.select("file_id", "season")
    return build_draft_boards(
        store.read(VOR, season=seasons), adp_df, crosswalk_df, files_df
    )


def draft_boards_from_landed_files(landing: Landing, store: Store) -> DataFrame:
    """Build one draft board for each valid ADP file submitted by users."""
    return _build_draft_boards(
        landing, store, validate_adp_files(landing.documents("adp_files"))
    )


def draft_board_from_file(
    landing: Landing, store: Store, path: str, season: int
) -> DataFrame:
    """Build a season's draft board from an ADP file, or one board per file in a directory."""
    validated_df = validate_adp_files(
        adp_files.read_adp_files(landing.spark, path, season)
    )
    if validated_df.filter("reason IS NULL").isEmpty():
        reason = validated_df.selectExpr("coalesce(min(reason), 'no files')").first()[0]
        supported = ", ".join(f".{extension}" for extension in adp_files.EXTENSIONS)
        raise RejectedInputError(
            f"Cannot use {path}: {reason}. ADP files may be {supported}"
        )
    return _build_draft_boards(landing, store, validated_df)
