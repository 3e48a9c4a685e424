"""Tests for batch job reruns, partial loads, restarts and failures. All payloads are synthetic."""

import shutil
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from hashmark import MissingDataError, RejectedInputError, Store
from hashmark.jobs import boards, ingest, seasons, sync, user_files
from hashmark.jobs.quarantine import quarantine_all
from hashmark.jobs.team_history import merge_snapshots
from hashmark.operators.lineups import lineup_points
from hashmark.sources import tables
from hashmark.sources.club_rosters import CLUB_ROSTER_FEED
from tests.support.frames import collect_sorted_rows, collect_as_dict
from tests.support.landed import (
    land,
    league,
    line,
    make_roster_row,
    make_adp_snapshot,
    make_projection_page,
    response,
    scores,
)


@pytest.fixture
def two_seasons(landing):
    """Two running backs in 2023 and 2024. Player 1 scores 30 in each, player 2 scores 10."""
    players = [(season, n) for season in (2023, 2024) for n in (1, 2)]
    land(
        landing.root,
        season_rosters=[
            make_roster_row(n, season=s, seq=s * 10 + n) for s, n in players
        ],
        weekly_stats=[
            line(s * 10 + n, f"00-{n}", 500 - 200 * n, season=s) for s, n in players
        ],
    )
    return landing


@pytest.fixture
def valued(two_seasons, store):
    sync.rebuild_history(two_seasons, store)
    return two_seasons


def list_partition_files(store, table, partition=""):
    return sorted(Path(store.path(table), partition).rglob("*.parquet"))


def fail(*_, **__):
    raise KeyboardInterrupt


def test_per_season_stats_ingestion_is_idempotent(two_seasons, store):
    assert ingest.load_crosswalk(two_seasons, [2023]).count() == 2
    for requested_seasons in ([2023], [2024], [2023]):
        assert (
            ingest.ingest_weekly_stats(two_seasons, store, requested_seasons).count()
            == 2
        )
    assert store.read(tables.ACTUAL_WEEKLY).count() == 4


def test_seasons_without_input_are_logged_and_skipped(two_seasons, store, caplog):
    assert seasons.store_season_values(two_seasons, store).isEmpty()
    ingest.ingest_weekly_stats(two_seasons, store)
    seasons.store_season_totals(store, [1999, 2024])
    assert store.seasons(tables.TOTALS) == [2024] and not store.exists(tables.VOR)
    assert "No totals rows" in caplog.text
    assert "actual_weekly rows for seasons [1999]" in caplog.text


def test_ingesting_one_adp_market_preserves_others(two_seasons, store):
    land(
        two_seasons.root,
        adp_payloads=[
            make_adp_snapshot(1, {"Player 1": 1}),
            make_adp_snapshot(2, {"Player 1": 2}, teams=10),
        ],
    )
    ingest.ingest_adp(two_seasons, store, source=None, teams=None)
    land(two_seasons.root, adp_payloads=[make_adp_snapshot(3, {"Player 2": 3})])
    ingest.ingest_adp(two_seasons, store, [2024])
    assert collect_sorted_rows(store.read(tables.ADP), "teams", "player_id") == [
        (10, "h1"),
        (12, "h2"),
    ]
    with pytest.raises(ValueError, match="Unknown ADP source"):
        ingest.ingest_adp(two_seasons, store, source="legacy")


def test_newer_malformed_payload_is_quarantined_or_raises_in_strict_mode(
    landing, store
):
    land(
        landing.root,
        projection_payloads=[
            response(1, make_projection_page({"7": 9})),
            response(2, "{"),
        ],
    )
    with pytest.raises(RejectedInputError, match="seq 2 is rejected: bad_json"):
        ingest.ingest_projections(landing, store, strict=True)
    assert not store.exists(tables.PROJECTION_WEEKLY)
    assert collect_sorted_rows(
        ingest.ingest_projections(landing, store), "player_id", "fantasy_pts"
    ) == [("7", 9)]
    request = {"season": "2024", "week": "1", "page": "1"}
    assert collect_sorted_rows(
        quarantine_all(landing, store), "seq", "payload", "request"
    ) == [(2, "{", request)]


def test_weekly_board_refresh_overwrites_only_requested_week(landing, store):
    pages = [
        response(week, make_projection_page({"7": 9, "8": 4}), week=week)
        for week in (1, 2)
    ]
    land(landing.root, projection_payloads=pages)
    assert collect_sorted_rows(
        boards.weekly_top(landing, store, length=1), "week", "vor"
    ) == [(1, 5), (2, 5)]
    land(
        landing.root,
        projection_payloads=[response(3, make_projection_page({}), week=2)],
    )
    assert boards.weekly_board(landing, store, [2024], [2]).isEmpty()
    assert collect_sorted_rows(store.read(tables.PROJECTION_WEEKLY), "week") == [
        (1,),
        (1,),
    ]


def test_weekly_board_supports_custom_scoring_rules(landing, store):
    land(
        landing.root,
        projection_payloads=[response(1, make_projection_page({"7": 9, "8": 4}))],
    )
    board = boards.weekly_board(landing, store, rules={"rush_yds": 0.2})
    assert collect_sorted_rows(board, "player_id", "pts", "vor_f") == [
        ("7", 18, 10),
        ("8", 8, 0),
    ]


def test_league_reload_overwrites_only_that_league(landing, store):
    land(
        landing.root,
        league_payloads=[league(1, "A", 2023), league(2, "B", 2023)],
        league_user_payloads=[
            response(n, [{"user_id": n}], league_id=league_id)
            for n, league_id in enumerate("AB")
        ],
        matchup_payloads=[scores(1, "A", 1, 2), scores(2, "B", 3, 4)],
    )
    sync.sync_leagues(landing, store)
    land(
        landing.root,
        league_payloads=[league(3, "A", 2024)],
        league_user_payloads=[
            response(3, [{"user_id": 9, "new": {"field": 1}}], league_id="A")
        ],
        matchup_payloads=[
            response(3, [{"points": 5, "ruling": {"by": "x"}}], league_id="A")
        ],
    )
    sync.sync_leagues(landing, store, league_ids=["A"])
    assert collect_as_dict(store.read(tables.LEAGUE), "league_id", "season") == {
        "A": 2024,
        "B": 2023,
    }
    assert collect_sorted_rows(
        store.read_in_full(tables.TEAM), "team_id", "new_field"
    ) == [
        ("1", None),
        ("9", 1),
    ]
    rosters = collect_sorted_rows(
        store.read_in_full(tables.ROSTER_WEEKLY), "season", "points", "ruling_by"
    )
    assert rosters == [(2023, 3, None), (2023, 4, None), (2024, 5, "x")]


def test_field_names_with_special_characters_round_trip(landing, store):
    fields = {"a.b": "1", "it's `x`": "2", "${env:HOME}": "3", "x y,(z)": "4"}
    users = [response(1, [fields], league_id="A"), response(2, [{}], league_id="B")]
    land(landing.root, league_user_payloads=users)
    for league_id in "AB":
        ingest.ingest_league_teams(landing, store, [league_id])
    stored = store.read_in_full(tables.TEAM, league_id=["A"]).first().asDict()
    assert {
        key.replace(".", "_"): value for key, value in fields.items()
    }.items() <= stored.items()


def test_wide_payload_flattens_to_typed_columns_without_dropping_fields(landing, store):
    wide_record = {"players_points": {str(n): n + 0.5 for n in range(500)}}
    land(
        landing.root,
        league_payloads=[league(1, "A"), league(2, "B")],
        matchup_payloads=[
            response(1, [wide_record, wide_record], league_id="A"),
            response(2, [{"ruling": {"by": "x"}}], league_id="B"),
        ],
    )
    stored = ingest.ingest_rosters_weekly(landing, store)
    assert {(f"players_points_{n}", "double") for n in range(500)} <= set(stored.dtypes)
    assert collect_sorted_rows(stored, "players_points_499", "ruling_by") == [
        (499.5, None)
    ] * 2 + [(None, "x")]


def test_schema_evolution_widens_types_and_preserves_existing_column_names(
    landing, store
):
    first = {"a_b": 1, "n": 1, "flag": True, "list": ["x"]}
    second = {"a": {"b": 2}, "A_B": 3, "n": 2**63, "flag": "yes", "list": 1}
    users = [response(1, [first], league_id="A"), response(2, [second], league_id="B")]
    land(landing.root, league_user_payloads=users)
    for league_id in "AB":
        ingest.ingest_league_teams(landing, store, [league_id])
    name_by_path = {
        field.metadata["path"]: field.name for field in store.extra_columns(tables.TEAM)
    }
    columns = ["a_b", name_by_path["a.b"], name_by_path["A_B"], "n", "flag", "list"]
    assert collect_sorted_rows(store.read_in_full(tables.TEAM), *columns) == [
        (1, None, None, 1.0, "true", '["x"]'),
        (None, 2, 3, 2.0**63, "yes", "1"),
    ]


def test_matchups_are_deferred_until_their_league_arrives(landing, store):
    land(landing.root, matchup_payloads=[scores(1, "A", 1, 2)])
    assert ingest.ingest_rosters_weekly(landing, store).isEmpty()
    assert collect_sorted_rows(
        store.read(tables.UNPLACED_MATCHUPS), "league_id", "seq"
    ) == [("A", 1)]
    land(landing.root, league_payloads=[league(1, "A")])
    assert ingest.ingest_rosters_weekly(landing, store).count() == 2
    assert store.read(tables.UNPLACED_MATCHUPS).isEmpty()


def test_restarted_sync_loads_only_missing_tables(two_seasons, store, monkeypatch):
    land(
        two_seasons.root,
        league_payloads=[league(1, "A")],
        matchup_payloads=[scores(1, "A", 1, 2)],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ingest, "ingest_rosters_weekly", fail)
        sync.sync_leagues(two_seasons, store)
    league_files = list_partition_files(store, tables.LEAGUE)
    assert collect_sorted_rows(sync.sync_leagues(two_seasons, store)) == [
        ("actual_weekly", 2023, 1, 2, 2),
        ("actual_weekly", 2024, 1, 2, 2),
        ("league", 2024, 0, 1, 1),
        ("roster_weekly", 2024, 1, 2, 1),
    ]
    assert league_files and list_partition_files(store, tables.LEAGUE) == league_files


def test_lineups_can_be_scored_from_synced_tables(two_seasons, store):
    team = {
        "roster_id": 1,
        "points": 31,
        "starters": ["h1"],
        "players": ["h2"],
        "position": "x",
    }
    land(
        two_seasons.root,
        league_payloads=[league(1, "A")],
        matchup_payloads=[response(1, [team], league_id="A")],
    )
    sync.sync_leagues(two_seasons, store)
    stored = map(
        store.read, (tables.ROSTER_WEEKLY, tables.LEAGUE, tables.ACTUAL_WEEKLY)
    )
    assert collect_sorted_rows(
        lineup_points(*stored), "starter_pts", "bench_pts", "gap"
    ) == [(30, 10, 1)]


def test_resumed_rebuild_skips_completed_steps(two_seasons, store):
    partial_summary = sync.rebuild_history(two_seasons, store, max_steps=3)
    assert collect_sorted_rows(partial_summary, "season", "total_rows", "vor_rows") == [
        (2023, 2, 0),
        (2024, 0, 0),
    ]
    completed_files = list_partition_files(
        store, tables.ACTUAL_WEEKLY
    ) + list_partition_files(store, tables.TOTALS)
    resumed_summary = collect_sorted_rows(sync.rebuild_history(two_seasons, store))
    assert resumed_summary == [(season, 2, 0, 2, 2, 1, 40) for season in (2023, 2024)]
    assert all(file.exists() for file in completed_files)

    vor_files = list_partition_files(store, tables.VOR)
    assert (
        collect_sorted_rows(sync.rebuild_history(two_seasons, store)) == resumed_summary
    )
    assert list_partition_files(store, tables.VOR) == vor_files


@pytest.mark.parametrize("max_steps", [1, 3])
def test_step_limited_rebuild_completes_while_new_stats_arrive(
    two_seasons, store, max_steps
):
    original_files = None
    for run_index in range(6 // max_steps):
        vor_row_counts = collect_sorted_rows(
            sync.rebuild_history(two_seasons, store, max_steps=max_steps), "vor_rows"
        )
        original_files = original_files or list_partition_files(
            store, tables.ACTUAL_WEEKLY, "season=2023"
        )
        land(two_seasons.root, weekly_stats=[line(90000 + run_index, "00-2", 200)])
    assert vor_row_counts == [(2,), (2,)]
    final_summary = sync.rebuild_history(two_seasons, store, max_steps=3)
    assert collect_sorted_rows(final_summary, "points") == [(40,), (50,)]
    assert (
        list_partition_files(store, tables.ACTUAL_WEEKLY, "season=2023")
        == original_files
    )


def test_rebuild_recomputes_after_partial_write_or_input_change(
    valued, store, monkeypatch
):
    def simulate_partial_write(*_, **__):
        list_partition_files(store, tables.VOR)[0].unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(sync, "store_season_values", simulate_partial_write)
        sync.rebuild_history(valued, store, teams=10)
    assert collect_sorted_rows(sync.rebuild_history(valued, store), "vor_rows") == [
        (2,),
        (2,),
    ]
    land(valued.root, weekly_stats=[line(99999, "00-2", 200)])
    assert collect_sorted_rows(
        sync.rebuild_history(valued, store, [2024]), "points"
    ) == [(50,)]


def test_stat_merge_is_idempotent_and_refreshes_only_affected_seasons(valued, store):
    original_files = list_partition_files(store, tables.VOR, "season=2023")
    land(valued.root, weekly_stats=[line(99999, "00-2", 250), line(1, "00-1", 0)])
    late_stats = valued.stats().filter("seq IN (1, 99999)")
    changes = collect_sorted_rows(
        seasons.merge_stat_lines(valued, store, late_stats),
        "player_id",
        "new_pts",
        "new_vor",
    )
    assert changes == [("h1", 30, 5), ("h2", 25, 0)]
    assert seasons.merge_stat_lines(valued, store, late_stats).isEmpty()
    assert list_partition_files(store, tables.VOR, "season=2023") == original_files


def test_interrupted_merge_can_be_retried_and_matches_full_rebuild(
    valued, store, monkeypatch
):
    land(valued.root, weekly_stats=[line(99999, "00-2", 400, week=2)])
    late_stats = valued.stats().filter("seq = 99999")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(seasons, "store_season_values", fail)
        seasons.merge_stat_lines(valued, store, late_stats)
    assert seasons.merge_stat_lines(valued, store, late_stats).count() == 2
    rebuilt_store = Store.scratch(store.spark)
    sync.rebuild_history(valued, rebuilt_store)
    for table in (tables.ACTUAL_WEEKLY, tables.TOTALS, tables.VOR):
        assert collect_sorted_rows(store.read(table)) == collect_sorted_rows(
            rebuilt_store.read(table)
        )


def test_draft_board_reuses_stored_adp_and_ingests_missing_league_sizes(valued, store):
    land(valued.root, adp_payloads=[make_adp_snapshot(1, {"Player 1": 4})])
    board = boards.draft_board(valued, store, [2024])
    assert collect_sorted_rows(board, "player_name", "value_vs_adp") == [
        ("Player 1", 5),
        ("Player 2", None),
    ]
    land(
        valued.root,
        adp_payloads=[
            make_adp_snapshot(2, {"Player 1": 1}),
            make_adp_snapshot(3, {"Player 1": 2}, teams=10),
        ],
    )
    for teams, adp in ((12, 4), (10, 2)):
        assert (
            collect_as_dict(
                boards.draft_board(valued, store, [2024], teams), "player_id", "adp"
            )["h1"]
            == adp
        )


def test_draft_board_tolerates_missing_adp_feed(valued, store, caplog):
    shutil.rmtree(valued.path("adp_payloads"))
    assert collect_sorted_rows(
        boards.draft_board(valued, store, [2024]), "board_rank", "adp"
    ) == [(1, None), (2, None)]
    assert "could not be loaded" in caplog.text


def test_draft_board_propagates_write_failure(valued, store):
    land(valued.root, adp_payloads=[make_adp_snapshot(1, {"Player 1": 4})])
    # Force the write to fail by creating a file where Spark expects its staging directory.
    Path(store.path(tables.ADP)).mkdir()
    Path(store.path(tables.ADP), "_temporary").touch()
    with pytest.raises((Py4JJavaError, PySparkException)):
        boards.draft_board(valued, store, [2024])


def test_csv_import_supports_multiline_fields(two_seasons, tmp_path):
    land(two_seasons.root, season_rosters=[make_roster_row(3, player_name="Player 1")])
    csv_text = 'full_name,note,position,adp\r\nPlayer 1,"ask\n\nx,QB,1\r\n",RB,2\r\nNobody,,RB,\r\n'
    (tmp_path / "sheet.csv").write_bytes(csv_text.encode())
    records = user_files.import_path(two_seasons, str(tmp_path / "sheet.csv"), 2024)
    assert collect_sorted_rows(records, "entry_no", "adp", "note", "player_ids") == [
        (1, 2, "ask\n\nx,QB,1\r\n", ["h1", "h3"]),
        (2, None, None, []),
    ]


def test_draft_board_logs_missing_vor(landing, store, caplog):
    assert boards.draft_board(landing, store, [2024]).isEmpty()
    assert "No vor rows for seasons [2024]" in caplog.text


def test_user_file_overrides_market_adp_without_writing_adp_table(
    valued, store, tmp_path
):
    for name in ("ranks.csv", "ranks.txt"):
        (tmp_path / name).write_text(
            "full_name,position,adp\nPlayer 1,QB,2\nNobody,RB,1\n"
        )
    board = user_files.draft_board_from_file(
        valued, store, str(tmp_path / "ranks.csv"), 2024
    )
    assert collect_sorted_rows(board, "player_id", "position", "value_vs_adp") == [
        ("h1", "RB", 10),
        ("h2", "RB", None),
    ]
    assert not store.exists(tables.ADP)
    with pytest.raises(RejectedInputError, match="unsupported_extension"):
        user_files.draft_board_from_file(
            valued, store, str(tmp_path / "ranks.txt"), 2024
        )


def club(seq, team, name="Ana"):
    roster = [{"playerID": "7", "sleeperBotID": "h1", "longName": name}]
    return response(seq, {"body": {"roster": roster}}, team=team)


def test_season_board_builds_player_directory_once_and_requires_totals(valued, store):
    for seq, name in ((2, "Ana"), (1, "Not loaded")):
        land(valued.root, team_roster_payloads=[club(seq, "AAA", name)])
        board = boards.season_board(valued, store, [2024])
        assert collect_sorted_rows(board, "full_name", "team") == [
            ("Ana", "AAA"),
            ("\N{EN DASH}", None),
        ]
    with pytest.raises(MissingDataError, match="1999"):
        boards.season_board(valued, store, [1999, 2024])


def test_late_snapshot_splits_history_version_and_replay_is_idempotent(landing, store):
    land(
        landing.root,
        team_roster_payloads=[club(1, "AAA"), club(2, "BBB"), club(3, "AAA")],
    )
    validated = CLUB_ROSTER_FEED.screen(landing.read(CLUB_ROSTER_FEED.table))
    for batch_filter in ("seq != 2", "seq = 2", "seq = 2"):
        merge_snapshots(
            store, CLUB_ROSTER_FEED.accepted(validated).filter(batch_filter)
        )
    history = collect_sorted_rows(
        store.read_in_full(tables.TEAM_HISTORY),
        "from_seq",
        "to_seq",
        "team",
        "sightings",
    )
    assert history == [(1, 2, "AAA", 1), (2, 3, "BBB", 1), (3, None, "AAA", 1)]
