"""Maintain the versioned history of each player's club and position."""

from pyspark.sql import DataFrame

from hashmark.jobs.quarantine import validate_payloads
from hashmark.operators.history import team_history
from hashmark.scratch import collect_small
from hashmark.sources.club_rosters import CLUB_ROSTER_FEED, club_listings, sightings
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store
from hashmark.sources.tables import PLAYER_SIGHTINGS, TEAM_HISTORY


def merge_snapshots(store: Store, valid_df: DataFrame) -> None:
    """Merge a batch of validated club roster snapshots into the affected players' history.

    A late-arriving snapshot can split an existing version in two, so the underlying observations
    are also stored and the affected players' versions are recomputed from them.
    """
    observations_df = store.extend_groups(
        PLAYER_SIGHTINGS, sightings(club_listings(valid_df)), ["player_id"]
    )
    store.replace(
        TEAM_HISTORY,
        team_history(observations_df),
        keys=observations_df.select("player_id"),
    )


def load_team_history(landing: Landing, store: Store) -> DataFrame:
    """Merge all landed club rosters into the history, batched by calendar year of ``landed_at``."""
    payloads_df = landing.documents(CLUB_ROSTER_FEED.table)
    valid_df = validate_payloads(store, CLUB_ROSTER_FEED, payloads_df, superseded=True)
    years = collect_small(valid_df.selectExpr("year(landed_at)").distinct(), "years")
    for (year,) in sorted(years):
        merge_snapshots(store, valid_df.filter(f"year(landed_at) = {year}"))
    return store.read(TEAM_HISTORY)
