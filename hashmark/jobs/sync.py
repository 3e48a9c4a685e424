"""Resumable multi-table jobs, each ending with an audit of the stored data."""

from collections.abc import Callable, Collection
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.jobs import ingest
from hashmark.jobs.progress import ProgressTracker, compute_fingerprint
from hashmark.jobs.seasons import store_season_totals, store_season_values
from hashmark.operators.identity import attach_names
from hashmark.operators.shaping import filter_by_values, union_all
from hashmark.rules import DEFAULT_TEAMS, REGULAR_WEEKS
from hashmark.scratch import collect_small
from hashmark.sources.landing import Landing
from hashmark.sources.store import Store, Table
from hashmark.sources.tables import (
    ACTUAL_WEEKLY,
    LEAGUE,
    ROSTER_WEEKLY,
    TEAM,
    TOTALS,
    VOR,
)
from hashmark.threads import run_concurrently

# Maps each synced table to the id column used for its distinct count.
SYNCED_IDS = {
    LEAGUE: "league_id",
    TEAM: "team_id",
    ROSTER_WEEKLY: "league_id",
    ACTUAL_WEEKLY: "player_id",
}

STAT_INPUTS = ("weekly_stats", "season_rosters")


def sync_leagues(
    landing: Landing,
    store: Store,
    league_ids: Collection[str] | None = None,
    seasons: Collection[int] | None = None,
    weeks: Collection[int] | None = None,
) -> DataFrame:
    """Ingest leagues, teams, weekly rosters and weekly stats, skipping up-to-date tables."""

    def sync_table(
        table: Table,
        inputs: Collection[str],
        ingest_fn: Callable,
        *scope: Collection | None,
    ) -> None:
        tracker = ProgressTracker(store, "sync")
        extents = [landing.extent(name) for name in inputs]
        fingerprint = compute_fingerprint(
            landing=landing.root, inputs=extents, scope=scope
        )
        if tracker.finished_with(table.name) != fingerprint or not store.exists(table):
            with tracker.working_on({table.name: fingerprint}):
                ingest_fn(landing, store, *scope)

    # These three steps share the quarantine table, so they must run sequentially.
    def sync_host_feeds() -> None:
        sync_table(LEAGUE, ["league_payloads"], ingest.ingest_leagues, league_ids)
        sync_table(
            TEAM, ["league_user_payloads"], ingest.ingest_league_teams, league_ids
        )
        inputs = ["league_payloads", "matchup_payloads"]
        sync_table(
            ROSTER_WEEKLY, inputs, ingest.ingest_rosters_weekly, league_ids, weeks
        )

    def sync_weekly_stats() -> None:
        sync_table(
            ACTUAL_WEEKLY, STAT_INPUTS, ingest.ingest_weekly_stats, seasons, weeks
        )

    run_concurrently(store.spark, sync_host_feeds, sync_weekly_stats)
    return partition_counts(store)


def partition_counts(store: Store) -> DataFrame:
    """Count rows and distinct ids per synced table partition. Unused partition keys are 0."""
    ids_df = union_all(
        store.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            "season" if "season" in table.partition_by else "0S AS season",
            "week" if "week" in table.partition_by else "0Y AS week",
            f"{id_column} AS id",
        )
        for table, id_column in SYNCED_IDS.items()
    )
    return ids_df.groupBy("table_name", "season", "week").agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT id) AS id_count")
    )


def fingerprint_landed_seasons(
    landing: Landing, seasons: Collection[int] | None = None
) -> dict[int, str]:
    """Return a fingerprint of the landed rows for each season that has regular-season stats."""
    source_dfs = [
        filter_by_values(landing.stats(seasons), week=REGULAR_WEEKS),
        landing.rosters(seasons),
    ]
    summary_expr = "struct(count(*), max(seq), bit_xor(xxhash64(seq)))"
    stats_df, rosters_df = (
        df.groupBy("season").agg(expr(summary_expr)) for df in source_dfs
    )
    summaries = collect_small(stats_df.join(rosters_df, "season", "left"), "seasons")
    return {
        season: compute_fingerprint(inputs=inputs)
        for season, *inputs in sorted(summaries)
    }


def rebuild_history(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    teams: int = DEFAULT_TEAMS,
    max_steps: int | None = None,
) -> DataFrame:
    """Rebuild weekly stats, totals and valuations from raw stats, resuming from saved progress.

    A step is one stage of one season, and all pending seasons of a stage run as one Spark job. A
    season is reloaded only if its own rows have changed. ``max_steps`` limits the run so that a
    long rebuild can span several maintenance windows. A limited run finishes in-progress seasons
    before processing newly landed rows, so frequent arrivals cannot starve the later stages.
    """
    inputs = fingerprint_landed_seasons(landing, seasons)
    stages = (
        (ACTUAL_WEEKLY, inputs, partial(ingest.ingest_weekly_stats, landing, store)),
        (
            TOTALS,
            dict.fromkeys(inputs, compute_fingerprint()),
            partial(store_season_totals, store),
        ),
        (
            VOR,
            dict.fromkeys(inputs, compute_fingerprint(teams=teams)),
            partial(store_season_values, landing, store, teams=teams),
        ),
    )
    trackers = [
        ProgressTracker(store, f"rebuild/{table.name}") for table, _, _ in stages
    ]
    steps_left = len(stages) * len(inputs) if max_steps is None else max_steps
    for reload_changed in (True,) if max_steps is None else (False, True):
        for stage_idx, (table, fingerprints, build_fn) in enumerate(stages):
            tracker = trackers[stage_idx]
            completed = (
                {s: tracker.finished_with(s) for s in inputs}
                if store.exists(table)
                else {}
            )
            if table == ACTUAL_WEEKLY and not reload_changed:
                fingerprints = {s: completed.get(s) or fingerprints[s] for s in inputs}
            if pending := [s for s in inputs if completed.get(s) != fingerprints[s]][
                :steps_left
            ]:
                for downstream_tracker, season in product(
                    trackers[stage_idx + 1 :], pending
                ):
                    downstream_tracker.reopen(season)
                with tracker.working_on(
                    {season: fingerprints[season] for season in pending}
                ):
                    build_fn(pending)
                steps_left -= len(pending)
    return reconcile_stages(store, seasons)


def backfill_history(
    landing: Landing, store: Store, teams: int = DEFAULT_TEAMS
) -> DataFrame:
    """Backfill all seasons from landed files of any schema and return valuations with names."""
    rebuild_history(landing, store, teams=teams)
    vor_df = attach_names(store.read(VOR), ingest.load_crosswalk(landing))
    value_columns = ["position", "fantasy_pts_season", "vor", "tier"]
    return vor_df.selectExpr(
        "season", "player_id", "player_name AS full_name", *value_columns
    )


def reconcile_stages(store: Store, seasons: Collection[int] | None = None) -> DataFrame:
    """Summarize the three stored stages per season. Totals and VOR row counts should match."""
    metrics_by_table = {
        ACTUAL_WEEKLY: [
            "count(*) AS weekly_rows",
            "count_if(player_id IS NULL) AS unmatched_rows",
        ],
        TOTALS: ["count(*) AS total_rows", "sum(double(fantasy_pts_season)) AS points"],
        VOR: ["count(*) AS vor_rows", "count_if(vor > 0) AS positive_rows"],
    }
    weekly_df, totals_df, vor_df = (
        store.read(table, season=seasons).groupBy("season").agg(*map(expr, agg_exprs))
        for table, agg_exprs in metrics_by_table.items()
    )
    joined_df = (
        weekly_df.join(totals_df, "season", "left")
        .join(vor_df, "season", "left")
        .fillna(0)
    )
    return joined_df.selectExpr("* EXCEPT (points)", "points")
