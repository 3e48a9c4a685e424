"""Jobs that build draft-day and in-season boards for fantasy managers."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from hashmark.errors import MissingDataError
from hashmark.jobs import ingest
from hashmark.jobs.seasons import available_seasons, compute_vor_from_totals
from hashmark.operators import boards
from hashmark.operators.identity import attach_directory
from hashmark.rules import BOARD_LENGTH, DEFAULT_TEAMS
from hashmark.sources.adp_feeds import ADP_FEED, DEFAULT_SOURCE, filter_by_market
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store
from hashmark.sources.tables import ADP, PLAYER_DIRECTORY, TOTALS, VOR

log = logging.getLogger(__name__)


def draft_board(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Rank each season's top 150 players by stored value and compare them with one market's ADP.

    Uses stored ADP for the source and league size where available, and ingests the feed for the
    remaining seasons. If the feed has not landed or has no valid response, the board's ADP columns
    are null. Any other error propagates.
    """
    stored_adp_df = filter_by_market(store.read(ADP, season=seasons), source, teams)
    vor_seasons = available_seasons(store, VOR, seasons)
    missing = set(vor_seasons) - {
        season for season, _ in store.partitions_of(ADP, stored_adp_df)
    }
    if missing and landing.files.exists(landing.path(ADP_FEED.table)):
        ingested_adp_df = ingest.ingest_adp(
            landing, store, sorted(missing), source, teams
        )
        missing -= {season for season, _ in store.partitions_of(ADP, ingested_adp_df)}
    elif missing:
        log.warning("The %s feed could not be loaded: it has not landed", source)
    if missing:
        log.warning(
            "The %s feed gave no ADP for %s; those boards omit it",
            source,
            sorted(missing),
        )
    adp_df = filter_by_market(store.read(ADP, season=vor_seasons), source, teams)
    crosswalk_df = ingest.load_crosswalk(landing, vor_seasons)
    return boards.build_draft_boards(
        store.read(VOR, season=vor_seasons), adp_df, crosswalk_df
    )


def weekly_board(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    weeks: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
    rules: Mapping[str, float] | None = None,
) -> DataFrame:
    """Refresh the stored projections and build each week's full start/sit board."""
    projections_df = ingest.ingest_projections(landing, store, seasons, weeks, rules)
    return boards.to_start_sit_view(boards.weekly_boards(projections_df, teams))


def weekly_top(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    weeks: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
    length: int = BOARD_LENGTH,
    rules: Mapping[str, float] | None = None,
) -> DataFrame:
    """Refresh the stored projections and list each week's top players with unrounded values."""
    projections_df = ingest.ingest_projections(landing, store, seasons, weeks, rules)
    return boards.to_compact_view(boards.weekly_boards(projections_df, teams, length))


def season_board(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
) -> DataFrame:
    """Compute VOR from stored totals for any league size, adding player names and clubs."""
    stored_seasons = store.seasons(TOTALS, seasons)
    missing = sorted(set(seasons or ()) - set(stored_seasons))
    if missing or not store.files.exists(store.path(TOTALS)):
        raise MissingDataError(
            f"No totals for {missing or 'any season'}; run season-totals first"
        )
    if not store.exists(PLAYER_DIRECTORY):
        ingest.ingest_player_directory(landing, store)
    vor_df = compute_vor_from_totals(landing, store, stored_seasons, teams)
    enriched_df = attach_directory(vor_df, store.read(PLAYER_DIRECTORY))
    return enriched_df.select(*VOR.types, "full_name", "team")
