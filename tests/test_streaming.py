"""Tests for streaming queries restarted after late, duplicate or revised files arrive.

All payloads, including the malformed ones, are synthetic.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hashmark import Landing, Store
from hashmark.errors import SchemaError
from hashmark.plans.datasets import Datasets
from hashmark.sources import store as store_module
from hashmark.sources import tables
from hashmark.streaming import inbox
from hashmark.streaming.health import maintain_feed_health
from hashmark.streaming.inbox import (
    LandingStreamSource,
    ReplaySource,
    get_quarantine_table,
)
from hashmark.streaming.market import maintain_adp_alerts
from hashmark.streaming.projections import (
    maintain_projection_vs_actual,
    maintain_weekly_boards,
)
from hashmark.streaming.scoreboard import maintain_scoreboard
from hashmark.streaming.stats import maintain_leaderboard, maintain_scored_weeks
from tests.support.frames import collect_sorted_rows
from tests.support.landed import (
    land,
    line,
    make_roster_row,
    make_adp_snapshot,
    make_projection_page,
    response,
    scores,
)


@pytest.fixture
def deliver(landing, store):
    """Return a helper that appends rows to landing tables and runs a streaming job to completion."""
    land(landing.root, season_rosters=[make_roster_row(1), make_roster_row(2)])

    def run(start_query, **rows_by_table):
        land(landing.root, **rows_by_table)
        start_query(LandingStreamSource(landing), store).awaitTermination()

    return run


def test_replay_splits_file_into_micro_batches_and_resumes_after_failure(
    landing, store, monkeypatch
):
    def fail_after_first_batch(self, table, *args):
        if self.exists(table):
            raise OSError("made up for the test")
        return original_upsert(self, table, *args)

    land(
        landing.root, weekly_stats=[line(seq, str(seq % 20), seq) for seq in range(30)]
    )
    original_upsert = Store.upsert
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "upsert", fail_after_first_batch)
        maintain_scored_weeks(ReplaySource(landing, store), store).awaitTermination()
    resumed_query = maintain_scored_weeks(ReplaySource(landing, store), store)
    resumed_query.awaitTermination()
    assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
    assert collect_sorted_rows(store.read(tables.SCORED_WEEKLY), "seq") == [
        (seq,) for seq in range(10, 30)
    ]


def test_replay_does_not_read_or_delete_incomplete_split(landing, store):
    land(landing.root, weekly_stats=[line(1, "1", 10)])
    incomplete_path = f"{store.root}/_replay/weekly_stats.parquet/part-0.parquet"
    store.files.write_text(incomplete_path, "made up for the test")
    maintain_scored_weeks(ReplaySource(landing, store), store).awaitTermination()
    assert collect_sorted_rows(store.read(tables.SCORED_WEEKLY), "seq") == [(1,)]
    assert store.files.exists(incomplete_path)


@pytest.mark.parametrize(
    "columns", [{"gsis_id": ["1"]}, {"player_id": ["1"], "rush_yds": [9.0]}]
)
def test_stream_error_identifies_file_with_incompatible_schema(landing, store, columns):
    legacy_table = pa.table({"seq": [1], "season": [2020], "week": [1], **columns})
    pq.write_table(legacy_table, f"{landing.path('weekly_stats')}/older.parquet")
    for source in (LandingStreamSource(landing), ReplaySource(landing, store)):
        with pytest.raises(SchemaError, match="older.parquet"):
            source.stream("weekly_stats")


def test_single_file_table_can_be_streamed(spark, data_dir, store):
    maintain_adp_alerts(
        LandingStreamSource(Landing(spark, data_dir / "sf0.001")), store
    ).awaitTermination()
    assert not store.read(tables.ADP_ALERTS).isEmpty()


def test_only_newer_versions_replace_scored_rows(deliver, store):
    first_batch = [line(5, "00-1", 50), line(6, "00-2", 60), line(7, None, 70)]
    deliver(maintain_scored_weeks, weekly_stats=first_batch)
    deliver(
        maintain_scored_weeks,
        weekly_stats=[line(4, "1", 40), line(8, "2", 80), line(7, None, 70)],
    )
    stored_rows = collect_sorted_rows(
        store.read(tables.SCORED_WEEKLY), "player_id", "fantasy_pts"
    )
    assert stored_rows == [("h1", 5), ("h2", 8), (None, 7)]


def test_stat_correction_reduces_points_after_partial_batch_failure(
    deliver, store, monkeypatch
):
    def raise_os_error(*_args, **_kwargs):
        raise OSError("made up for the test")

    deliver(maintain_leaderboard, weekly_stats=[line(1, "1", 90), line(2, "2", 50)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "replace", raise_os_error)
        deliver(
            maintain_leaderboard,
            weekly_stats=[line(3, "1", 10), line(4, "1", 20, week=2)],
        )
    deliver(maintain_leaderboard)
    leaderboard_rows = collect_sorted_rows(
        store.read(tables.LEADERBOARD).drop("season", "position")
    )
    assert leaderboard_rows == [("h1", 2, 3, 2), ("h2", 1, 5, 1)]


def test_totals_use_latest_versions_without_rewriting_stored_stats(deliver, store):
    deliver(maintain_leaderboard, weekly_stats=[line(2, "1", 90), line(3, "2", 50)])
    files_before = set(store.read(tables.LEADERBOARD_LINES).inputFiles())
    deliver(maintain_leaderboard, weekly_stats=[line(4, "1", 10), line(1, "2", 70)])
    assert files_before < set(store.read(tables.LEADERBOARD_LINES).inputFiles())
    leaderboard_rows = collect_sorted_rows(
        store.read(tables.LEADERBOARD).drop("season", "position")
    )
    assert leaderboard_rows == [("h1", 1, 1, 2), ("h2", 1, 5, 1)]


def test_stream_totals_equal_batch_totals_on_fractional_yards(deliver, landing, store):
    deliver(maintain_leaderboard, weekly_stats=[line(9, "2", 10), line(1, "1", 10 / 3)])
    deliver(
        maintain_leaderboard,
        weekly_stats=[line(n, "1", 10 / 3, week=n) for n in (2, 3)],
    )
    leaderboard_df = store.read(tables.LEADERBOARD)
    columns = ["player_id", "fantasy_pts_season"]
    assert collect_sorted_rows(leaderboard_df, *columns, "position_rank") == [
        ("h1", 1, 1),
        ("h2", 1, 1),
    ]
    assert collect_sorted_rows(leaderboard_df, *columns) == collect_sorted_rows(
        Datasets(store.spark, landing.root).totals, *columns
    )


def test_scoreboard_update_rewrites_only_the_affected_league_file(
    deliver, store, monkeypatch
):
    monkeypatch.setattr(store_module, "ROWS_PER_FILE", 10)
    deliver(
        maintain_scoreboard,
        matchup_payloads=[scores(n, f"L{n}", 1, 0) for n in range(100)],
    )
    files_before = set(store.read(tables.SCOREBOARD).inputFiles())
    deliver(maintain_scoreboard, matchup_payloads=[scores(100, "L42", 1, 2)])
    scoreboard_df = store.read(tables.SCOREBOARD)
    assert (
        len(files_before) == 10
        and len(files_before - set(scoreboard_df.inputFiles())) == 1
    )
    assert collect_sorted_rows(scoreboard_df, "count(*)", "sum(lead_changes)") == [
        (100, 1)
    ]


def test_stream_periodically_compacts_small_files(deliver, store, monkeypatch):
    monkeypatch.setattr(inbox, "BATCHES_PER_COMPACTION", 2)
    for seq in (1, 2):
        deliver(maintain_scored_weeks, weekly_stats=[line(seq, str(seq), 10)])
    stored_df = store.read(tables.SCORED_WEEKLY)
    assert len(stored_df.inputFiles()) == 1 and stored_df.count() == 2


def test_revised_page_replaces_its_players_and_invalid_payloads_are_quarantined(
    deliver, store
):
    first_batch = [
        response(2, make_projection_page({"a": 9, "b": 1})),
        response(3, make_projection_page({"c": 5}), page=2),
        response(4, make_projection_page({"a": 1}), week=2),
    ]
    deliver(maintain_weekly_boards, projection_payloads=first_batch)
    second_batch = [
        response(5, make_projection_page({"a": 7})),
        response(1, make_projection_page({"stale": 99}), page=2),
        response(6, "<html>", page=2),
        response(7, make_projection_page({}), week=2),
    ]
    deliver(maintain_weekly_boards, projection_payloads=second_batch)
    board_rows = collect_sorted_rows(
        store.read(tables.WEEKLY_BOARD), "week", "board_rank", "player_id", "vor_f"
    )
    assert board_rows == [(1, 1, "a", 2), (1, 2, "c", 0)]
    assert collect_sorted_rows(
        store.read(get_quarantine_table(tables.WEEKLY_BOARD)), "seq", "reason"
    ) == [(6, "bad_json")]


def test_comparison_handles_either_arrival_order_and_retractions(deliver, store):
    roster = [{"playerID": f"f{n}", "sleeperBotID": f"h{n}"} for n in (1, 2)]
    deliver(
        maintain_projection_vs_actual,
        team_roster_payloads=[response(1, {"body": {"roster": roster}}, team="AAA")],
        weekly_stats=[line(1, "1", 100)],
        projection_payloads=[
            response(1, make_projection_page({"f1": 3, "f2": 4}), week=2)
        ],
    )
    deliver(
        maintain_projection_vs_actual,
        weekly_stats=[line(2, "1", 10, week=2)],
        projection_payloads=[
            response(2, make_projection_page({"f1": 6})),
            response(3, make_projection_page({"f1": 3}), week=2),
        ],
    )
    comparison_rows = collect_sorted_rows(
        store.read(tables.PROJECTION_VS_ACTUAL), "week", "player_id", "surprise"
    )
    assert comparison_rows == [(1, "h1", 4), (2, "h1", -2)]


def test_corrected_stats_join_late_projections_without_rewriting_stored_stats(
    deliver, store
):
    roster = [{"playerID": "f1", "sleeperBotID": "h1"}]
    deliver(
        maintain_projection_vs_actual,
        team_roster_payloads=[response(1, {"body": {"roster": roster}}, team="AAA")],
        weekly_stats=[line(1, "1", 100), line(2, "1", 30, week=2)],
    )
    files_before = set(store.read(tables.COMPARED_LINES).inputFiles())
    deliver(
        maintain_projection_vs_actual,
        weekly_stats=[line(3, "1", 80), line(2, "1", 30, week=2)],
        projection_payloads=[
            response(n, make_projection_page({"f1": 6}), week=n) for n in (1, 2)
        ],
    )
    assert files_before < set(store.read(tables.COMPARED_LINES).inputFiles())
    comparison_rows = collect_sorted_rows(
        store.read(tables.PROJECTION_VS_ACTUAL), "week", "player_id", "actual_pts"
    )
    assert comparison_rows == [(1, "h1", 8), (2, "h1", 3)]


def test_comparison_handles_nulls_duplicates_and_partial_batch_failure(
    deliver, store, monkeypatch
):
    def fail_on_entries_insert(self, table, *args):
        if table == tables.COMPARED_ENTRIES:
            raise OSError("made up for the test")
        return original_insert_new(self, table, *args)

    player_id_by_feed_id = {"f1": "h1", "twin": "h1", "f2": "h2", "f3": None}
    roster = [
        {"playerID": feed_id, "sleeperBotID": player_id}
        for feed_id, player_id in player_id_by_feed_id.items()
    ]
    duplicate_payload = response(
        1, make_projection_page({"f1": 3, "twin": 4, "f3": 5}), page=2
    )
    deliver(
        maintain_projection_vs_actual,
        team_roster_payloads=[response(1, {"body": {"roster": roster}}, team="AAA")],
        weekly_stats=[
            line(1, "1", 100),
            line(2, None, 50),
            line(3, "1", 70, season=2023),
        ],
        projection_payloads=[
            duplicate_payload,
            duplicate_payload,
            response(2, make_projection_page({"f1": 9, "f2": 1})),
        ],
    )
    original_insert_new = Store.insert_new
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "insert_new", fail_on_entries_insert)
        deliver(
            maintain_projection_vs_actual,
            projection_payloads=[
                duplicate_payload,
                response(3, make_projection_page({})),
                response(4, make_projection_page({"f2": 8}), page=None),
                response(5, None, page=2),
                response(6, make_projection_page({"f2": 2}), week=2),
            ],
        )
    deliver(maintain_projection_vs_actual)
    comparison_rows = collect_sorted_rows(
        store.read(tables.PROJECTION_VS_ACTUAL).drop("season", "position")
    )
    assert comparison_rows == [(1, "h1", 3, 10, 7), (2, "h2", 2, None, None)]
    assert collect_sorted_rows(store.read(tables.COMPARED_ENTRIES), "seq") == [
        (1,),
        (1,),
        (2,),
        (2,),
        (6,),
    ]


def test_comparison_looks_up_only_previously_stored_entries_for_projected_weeks(
    deliver, monkeypatch
):
    def spy_read_matching(self, table, keys):
        if table == tables.COMPARED_ENTRIES:
            lookups.append(
                (set(collect_sorted_rows(keys, "week")), self.read(table).count())
            )
        return original_read_matching(self, table, keys)

    lookups = []
    original_read_matching = Store.read_matching
    monkeypatch.setattr(Store, "read_matching", spy_read_matching)
    roster = [{"playerID": "f1", "sleeperBotID": "h1"}]
    deliver(
        maintain_projection_vs_actual,
        team_roster_payloads=[response(1, {"body": {"roster": roster}}, team="AAA")],
        weekly_stats=[line(week, "1", 10, week=week) for week in (1, 2, 3)],
        projection_payloads=[response(1, make_projection_page({"f1": 3}), week=2)],
    )
    assert lookups == [({(2,)}, 0)]


def test_late_poll_updates_lead_changes_but_not_latest_score(deliver, store):
    polls = [
        scores(1, "A", 5, 0),
        scores(3, "A", 7, 7),
        scores(4, "A", 9, 8),
        scores(5, "B", 1, 1),
    ]
    deliver(maintain_scoreboard, matchup_payloads=polls)
    deliver(maintain_scoreboard, matchup_payloads=[scores(2, "A", 5, 6), polls[0]])
    assert collect_sorted_rows(
        store.read(tables.SCOREBOARD).drop("week", "matchup_id")
    ) == [
        ("A", 4, 4, 1, 9, 8, 2),
        ("B", 1, 5, None, 1, 1, 0),
    ]


def test_late_snapshot_retracts_adp_alert(deliver, store):
    deliver(
        maintain_adp_alerts,
        adp_payloads=[
            make_adp_snapshot(1, {"Ana": 10}),
            make_adp_snapshot(3, {"Ana": 22}),
        ],
    )
    assert collect_sorted_rows(store.read(tables.ADP_ALERTS), "seq", "shift") == [
        (3, 12)
    ]
    deliver(maintain_adp_alerts, adp_payloads=[make_adp_snapshot(2, {"Ana": 16})])
    assert store.read(tables.ADP_ALERTS).isEmpty()


def test_feed_health_distinguishes_redeliveries_from_unique_payloads_across_restarts(
    deliver, store
):
    malformed_payload = response(2, "{", league_id="A")
    deliver(maintain_feed_health, matchup_payloads=[scores(1, "A"), malformed_payload])
    deliver(maintain_feed_health, matchup_payloads=[malformed_payload, scores(3, "A")])
    assert collect_sorted_rows(store.read(tables.FEED_HEALTH).drop("day")) == [
        ("matchup_payloads", 4, 3, 1, 3, True)
    ]
