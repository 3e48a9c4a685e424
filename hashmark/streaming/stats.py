"""Streaming jobs that maintain weekly scores and the season leaderboard from live box scores."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.jobs.ingest import load_crosswalk
from hashmark.operators.identity import attach_host_ids, attach_position, get_host_ids
from hashmark.operators.joins import order_keys_by_cardinality, join_null_safe
from hashmark.operators.picking import latest_per_key
from hashmark.operators.scoring import score_weekly, season_totals
from hashmark.operators.trends import leaderboard
from hashmark.scratch import materialize
from hashmark.sources.stats import LINE_KEY, get_line_versions, get_latest_versions
from hashmark.sources.store import Store, Table
from hashmark.sources.tables import LEADERBOARD, LEADERBOARD_LINES, SCORED_WEEKLY
from hashmark.streaming.inbox import LandingStreamSource

_PLAYER_SEASON_KEY = ["player_id", "season"]


def score_latest_lines(
    raw_lines_df: DataFrame, crosswalk_df: DataFrame, *, rounded: bool = True
) -> DataFrame:
    """Checkpoint and return each stat line's latest version in a batch, with points and host ID."""
    scored_df = score_weekly(
        get_line_versions(raw_lines_df), drop_stats=True, rounded=rounded
    )
    return materialize(attach_host_ids(get_latest_versions(scored_df), crosswalk_df))


def read_latest_player_lines(
    store: Store, table: Table, players_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Read the latest stat lines for the given player-seasons or player-weeks, across all their IDs.

    ``table`` may contain duplicates and multiple versions of a line; the row with the highest
    ``seq`` is used. Writes can therefore be append-only, so corrections and retries never rewrite
    a file.
    """
    host_ids_df = materialize(
        players_df.join(get_host_ids(crosswalk_df).hint("merge"), _PLAYER_SEASON_KEY)
    )
    stored_df = store.read_near(table, host_ids_df).select(
        *LINE_KEY, "seq", "fantasy_pts"
    )
    join_keys = order_keys_by_cardinality(
        [name for name in LINE_KEY if name in host_ids_df.columns]
    )
    return latest_per_key(
        stored_df.join(host_ids_df.hint("merge"), join_keys), [*LINE_KEY, "player_id"]
    )


def maintain_scored_weeks(inbox: LandingStreamSource, store: Store) -> StreamingQuery:
    """Start a query that upserts each stat line's latest scored version into ``scored_weekly``."""
    crosswalk_df = materialize(load_crosswalk(inbox.landing))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.upsert(
            SCORED_WEEKLY, score_latest_lines(batch_df, crosswalk_df), LINE_KEY
        )

    return inbox.start(
        inbox.stream("weekly_stats"), store, [SCORED_WEEKLY], process_batch
    )


def maintain_leaderboard(inbox: LandingStreamSource, store: Store) -> StreamingQuery:
    """Start a query that incrementally updates ``season_leaderboard``.

    A correction replaces the points of the earlier version. Only players in the micro-batch are
    re-aggregated, using unrounded points as in the batch job. Ranks are derived from the stored
    totals, and only changed rows are written.
    """
    crosswalk_df = materialize(load_crosswalk(inbox.landing))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        lines_df = score_latest_lines(batch_df, crosswalk_df, rounded=False)
        players_df = materialize(lines_df.select(*_PLAYER_SEASON_KEY).distinct())
        if not (seasons := store.partitions_of(LEADERBOARD, players_df)):
            return
        store.write(LEADERBOARD_LINES, lines_df, append=True)
        player_lines_df = read_latest_player_lines(
            store, LEADERBOARD_LINES, players_df, crosswalk_df
        )
        totals_df = attach_position(
            season_totals(player_lines_df, games=("seq", "size")), crosswalk_df
        )
        existing_df = store.read(LEADERBOARD, season={season for (season,) in seasons})
        other_players_df = existing_df.drop("position_rank").join(
            players_df, _PLAYER_SEASON_KEY, "left_anti"
        )
        updated_df = leaderboard(totals_df.unionByName(other_players_df))
        join_keys = order_keys_by_cardinality(existing_df.columns)
        changed_df = materialize(
            join_null_safe(updated_df, existing_df, join_keys, "left_anti")
        )
        store.replace(
            LEADERBOARD, changed_df, keys=changed_df.select(*_PLAYER_SEASON_KEY)
        )

    return inbox.start(
        inbox.stream("weekly_stats"),
        store,
        [LEADERBOARD, LEADERBOARD_LINES],
        process_batch,
    )
