"""Build season totals and valuations from weekly stats, by full refresh or incremental merge."""

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from hashmark.jobs.ingest import load_crosswalk
from hashmark.operators.history import diff_valuations
from hashmark.operators.identity import attach_host_ids, attach_position
from hashmark.operators.scoring import season_totals
from hashmark.operators.valuation import (
    FIVE_TIERS,
    SEASON_TOTALS,
    Tiering,
    value_over_replacement,
)
from hashmark.rules import DEFAULT_STARTERS, DEFAULT_TEAMS, HALF_PPR
from hashmark.scratch import materialize
from hashmark.sources.landing import Landing
from hashmark.sources.stats import LINE_KEY, get_latest_lines
from hashmark.sources.store import Store, Table
from hashmark.sources.tables import ACTUAL_WEEKLY, TOTALS, VOR

log = logging.getLogger(__name__)


def available_seasons(
    store: Store, table: Table, requested: Collection[int] | None
) -> list[int]:
    """Return the requested seasons present in the table, logging a warning for missing ones."""
    available = store.seasons(table, requested)
    missing = sorted(set(requested or ()) - set(available))
    if missing or not available:
        log.warning(
            "No %s rows for seasons %s in %s",
            table.name,
            missing or "at all",
            store.root,
        )
    return available


def store_season_totals(
    store: Store,
    seasons: Collection[int] | None = None,
    rules: Mapping[str, float] = HALF_PPR,
) -> DataFrame:
    """Score the stored weekly stats and write each player's season total."""
    available = available_seasons(store, ACTUAL_WEEKLY, seasons)
    totals_df = season_totals(store.read(ACTUAL_WEEKLY, season=available), rules)
    store.rewrite(TOTALS, totals_df, [(season,) for season in available])
    return store.read(TOTALS, season=available)


def compute_vor_from_totals(
    landing: Landing,
    store: Store,
    seasons: Collection[int],
    teams: int = DEFAULT_TEAMS,
    starters: Mapping[str, int] = DEFAULT_STARTERS,
    tiering: Tiering = FIVE_TIERS,
) -> DataFrame:
    """Return the stored totals with position, VOR and tier, in the ``vor`` table's schema."""
    players_df = attach_position(
        store.read(TOTALS, season=seasons), load_crosswalk(landing, seasons)
    )
    vor_df = value_over_replacement(
        materialize(players_df), SEASON_TOTALS, starters, teams, tiering
    )
    return vor_df.select(*VOR.types)


def store_season_values(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
    starters: Mapping[str, int] = DEFAULT_STARTERS,
    tiering: Tiering = FIVE_TIERS,
) -> DataFrame:
    """Compute value over replacement and tiers from the stored totals and write the result."""
    available = available_seasons(store, TOTALS, seasons)
    if available:
        store.write(
            VOR,
            compute_vor_from_totals(
                landing, store, available, teams, starters, tiering
            ),
        )
    return store.read(VOR, season=available)


def merge_stat_lines(
    landing: Landing, store: Store, raw_lines_df: DataFrame, teams: int = DEFAULT_TEAMS
) -> DataFrame:
    """Upsert new and corrected stat lines and return the players whose valuation changed.

    Totals and valuations are refreshed for every season in the input, even if no stored line
    changed. This makes an interrupted merge safe to rerun.
    """
    lines_df = materialize(
        attach_host_ids(get_latest_lines(raw_lines_df), load_crosswalk(landing))
    )
    seasons = sorted(
        {season for season, _ in store.upsert(ACTUAL_WEEKLY, lines_df, LINE_KEY)}
    )
    previous_vor_df = materialize(store.read(VOR, season=seasons))
    if seasons:
        store_season_totals(store, seasons)
        store_season_values(landing, store, seasons, teams)
    return materialize(
        diff_valuations(previous_vor_df, store.read(VOR, season=seasons))
    )
