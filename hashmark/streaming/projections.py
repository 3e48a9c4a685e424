"""Streaming projection jobs: start/sit boards and projected versus actual points."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, expr, inline, sort_array
from pyspark.sql.streaming import StreamingQuery

from hashmark.jobs.ingest import load_crosswalk
from hashmark.jobs.quarantine import validate_payloads
from hashmark.operators import outlook
from hashmark.operators.boards import to_start_sit_view, weekly_boards
from hashmark.operators.joins import order_keys_by_cardinality
from hashmark.operators.lineups import filter_to_projected_weeks
from hashmark.operators.scoring import PLAYER_WEEK_KEYS, sum_weekly_points
from hashmark.operators.shaping import filter_by_values, union_all
from hashmark.rules import BOARD_LENGTH, DEFAULT_TEAMS
from hashmark.scratch import materialize
from hashmark.sources.club_rosters import (
    CLUB_ROSTER_FEED,
    club_listings,
    player_directory,
)
from hashmark.sources.projections import (
    PROJECTION_FEED,
    parse_projection_entries,
    expand_stat_columns,
)
from hashmark.sources.store import Store
from hashmark.sources.tables import (
    BOARD_PAGES,
    COMPARED_ENTRIES,
    COMPARED_LINES,
    COMPARED_PAGES,
    PROJECTION_VS_ACTUAL,
    WEEKLY_BOARD,
)
from hashmark.streaming.inbox import LandingStreamSource, get_quarantine_table
from hashmark.streaming.stats import score_latest_lines, read_latest_player_lines
from hashmark.threads import run_concurrently

_PAGE_KEY = list(PROJECTION_FEED.request)


def _collect_page_items(
    pages_df: DataFrame, items_df: DataFrame, output_column: str
) -> DataFrame:
    """Return each page's ``seq`` and a sorted, possibly empty array of its ``item`` values."""
    by_page = union_all([pages_df.drop("content"), items_df]).groupBy(*_PAGE_KEY)
    sorted_items = sort_array(collect_list("item")).alias(output_column)
    return materialize(by_page.agg(expr("max(seq) AS seq"), sorted_items))


def maintain_weekly_boards(
    inbox: LandingStreamSource, store: Store, teams: int = DEFAULT_TEAMS
) -> StreamingQuery:
    """Start a query that updates the top 150 in ``weekly_board`` for only the weeks in each batch.

    Pages are stored in full, so a revision also removes the players it no longer lists.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        pages_df = validate_payloads(
            store, PROJECTION_FEED, batch_df, get_quarantine_table(WEEKLY_BOARD)
        )
        entry_expr = f"struct(* EXCEPT ({', '.join(_PAGE_KEY)}, stats)) AS item"
        parsed_df = _collect_page_items(
            pages_df,
            parse_projection_entries(pages_df).selectExpr(*_PAGE_KEY, entry_expr),
            "entries",
        )
        if weeks := store.upsert(BOARD_PAGES, parsed_df, _PAGE_KEY):
            current_df = store.read_partitions(BOARD_PAGES, weeks).select(
                *_PAGE_KEY, inline("entries")
            )
            boards_df = weekly_boards(current_df, teams, BOARD_LENGTH)
            store.rewrite(WEEKLY_BOARD, to_start_sit_view(boards_df), weeks)

    payloads_df = inbox.stream(PROJECTION_FEED.table)
    return inbox.start(payloads_df, store, [WEEKLY_BOARD, BOARD_PAGES], process_batch)


def _get_latest_projections(store: Store, entries_df: DataFrame) -> DataFrame:
    """Return deduplicated projections from the latest version of each page.

    ``entries_df`` must contain all entries for the player-weeks it covers.
    """
    versions_df = store.read_matching(COMPARED_PAGES, entries_df.select(*_PAGE_KEY))
    latest_df = versions_df.groupBy(*_PAGE_KEY).agg(expr("max(seq) AS seq"))
    return outlook.deduplicate_projections(
        entries_df.join(latest_df, ["seq", *_PAGE_KEY], "left_semi").drop("seq")
    )


def _get_distinct_player_weeks(entries_df: DataFrame) -> DataFrame:
    """Return distinct player-weeks, partitioned by player and season for the crosswalk join."""
    seasons_df = entries_df.groupBy("player_id", "season").agg(
        collect_set("week").alias("weeks")
    )
    return seasons_df.selectExpr("season", "explode(weeks) AS week", "player_id")


def maintain_projection_vs_actual(
    inbox: LandingStreamSource, store: Store
) -> StreamingQuery:
    """Start a query that updates ``projection_vs_actual`` as stats or projections arrive.

    A stream-stream join is append-only, but both inputs can update and retract rows. Both sides
    are therefore stored, and each batch rejoins only the affected player-weeks: those in its stat
    lines and those listed in any version of its pages. A player-week that no page has ever listed
    has no output row to add or retract, so it is stored but not joined.
    """
    crosswalk_df = materialize(load_crosswalk(inbox.landing))
    club_rosters_df = CLUB_ROSTER_FEED.screen(
        inbox.landing.documents(CLUB_ROSTER_FEED.table)
    )
    listings_df = club_listings(CLUB_ROSTER_FEED.accepted(club_rosters_df))
    directory_df = materialize(player_directory(listings_df))

    def merge_lines(batch_df: DataFrame) -> DataFrame:
        lines_df = score_latest_lines(
            batch_df.filter("line IS NOT NULL").select("line.*"), crosswalk_df
        )
        store.write(COMPARED_LINES, lines_df, append=True)
        return lines_df.filter("player_id IS NOT NULL").select(*PLAYER_WEEK_KEYS)

    def merge_pages(batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        payloads_df = batch_df.filter("page IS NOT NULL").select("page.*")
        pages_df = validate_payloads(
            store,
            PROJECTION_FEED,
            payloads_df,
            get_quarantine_table(PROJECTION_VS_ACTUAL),
        )
        parsed_df = parse_projection_entries(
            pages_df.dropna(subset=_PAGE_KEY), [*_PAGE_KEY, "seq"]
        )
        scored_df = outlook.score_projections(
            expand_stat_columns(parsed_df), keep=["seq"]
        )
        mapped_df = outlook.map_to_host_ids(scored_df, directory_df)
        entries_df = materialize(mapped_df.select(*COMPARED_ENTRIES.types))
        page_players_df = _collect_page_items(
            pages_df,
            entries_df.selectExpr(*_PAGE_KEY, "player_id AS item"),
            "player_ids",
        )
        versions_df = store.extend_groups(COMPARED_PAGES, page_players_df, _PAGE_KEY)
        return entries_df, versions_df.selectExpr(
            "season", "week", "explode(player_ids) AS player_id"
        )

    def merge_entries(
        new_entries_df: DataFrame, player_weeks_df: DataFrame
    ) -> DataFrame:
        lookup_keys_df = filter_to_projected_weeks(
            player_weeks_df, store.read(COMPARED_PAGES)
        )
        # All of the batch's entries are returned anyway, so insert them only after the lookup.
        stored_df = materialize(store.read_matching(COMPARED_ENTRIES, lookup_keys_df))
        store.insert_new(
            COMPARED_ENTRIES, new_entries_df, ["player_id", "seq", "entry_no"]
        )
        return union_all([stored_df, new_entries_df])

    def process_batch(batch_df: DataFrame, _: int) -> None:
        actual_keys_df, (new_entries_df, projected_keys_df) = run_concurrently(
            store.spark, lambda: merge_lines(batch_df), lambda: merge_pages(batch_df)
        )
        entries_df = merge_entries(
            new_entries_df, union_all([actual_keys_df, projected_keys_df])
        )
        affected_keys_df = _get_distinct_player_weeks(entries_df)
        seasons = {
            season for season, _ in store.partitions_of(COMPARED_ENTRIES, entries_df)
        }
        ids_df = filter_by_values(crosswalk_df, season=seasons)
        projected_df, lines_df = run_concurrently(
            store.spark,
            lambda: _get_latest_projections(store, entries_df),
            lambda: read_latest_player_lines(
                store, COMPARED_LINES, affected_keys_df, ids_df
            ),
        )
        # Match the projections' key order so the aggregation and the join share one shuffle.
        actual_df = sum_weekly_points(
            lines_df.repartition(*order_keys_by_cardinality(PLAYER_WEEK_KEYS))
        )
        # A clustered write evaluates its input twice, the first time to sample range boundaries.
        comparison_df = materialize(outlook.compare_to_actuals(projected_df, actual_df))
        store.replace(PROJECTION_VS_ACTUAL, comparison_df, keys=affected_keys_df)

    streams = [
        inbox.stream("weekly_stats").selectExpr("struct(*) AS line"),
        inbox.stream(PROJECTION_FEED.table).selectExpr("struct(*) AS page"),
    ]
    output_tables = [
        PROJECTION_VS_ACTUAL,
        COMPARED_LINES,
        COMPARED_PAGES,
        COMPARED_ENTRIES,
    ]
    return inbox.start(union_all(streams), store, output_tables, process_batch)
