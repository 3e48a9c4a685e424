from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from hashmark import SchemaError, Store, Table
from hashmark.files import FileSystem
from hashmark.scratch import collect_small, new_scratch_path, get_shared_dir
from hashmark.sources import store as store_module
from tests.support.frames import get_executed_plan, collect_sorted_rows, settings

LINES_SCHEMA = "season smallint, week tinyint, player_id string, seq bigint"
LINES_TABLE = Table("lines", LINES_SCHEMA, partition_by=("season", "week"))
LINE_KEY = ["season", "week", "player_id"]


@pytest.fixture
def lines(frame):
    return lambda *rows: frame(LINES_SCHEMA, *rows)


def test_write_creates_snappy_parquet_with_canonical_types_and_all_columns(
    store, frame
):
    table = Table("projection_weekly", "player_id string", extensible=True)
    path = store.write(table, frame("player_id long, proj_pts double", (7, 1.23)))
    (file,) = Path(path).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    assert collect_sorted_rows(store.read_in_full(table)) == [("7", 1.23)]


def test_missing_table_reads_as_empty_with_declared_schema(store, lines):
    assert store.read(LINES_TABLE).dtypes == lines().dtypes
    assert store.read(LINES_TABLE).isEmpty() and store.seasons(LINES_TABLE) == []


def test_missing_partition_column_raises_schema_error(store, lines):
    with pytest.raises(SchemaError, match="Missing week"):
        store.write(LINES_TABLE, lines().drop("week"))


def test_write_overwrites_only_matching_partitions_and_append_adds_rows(store, lines):
    store.write(LINES_TABLE, lines((2023, 1, "a", 1), (2024, 1, "b", 2)))
    store.write(LINES_TABLE, lines((2023, 1, "c", 3)))
    store.write(LINES_TABLE, lines((2024, 1, "b", 2)), append=True)
    assert collect_sorted_rows(store.read(LINES_TABLE), "player_id") == [
        ("b",),
        ("b",),
        ("c",),
    ]


def test_filtered_read_prunes_partitions_and_preserves_types(store, lines):
    store.write(
        LINES_TABLE, lines((2023, 1, "a", 1), (2024, 1, "b", 2), (2024, 2, "c", 3))
    )
    season_df = store.read(LINES_TABLE, season=[2024])
    assert season_df.dtypes == lines().dtypes and season_df.count() == 2
    for df in (season_df, store.read_partitions(LINES_TABLE, [(2024, 2)])):
        assert "DataFilters: []" in get_executed_plan(df)
        assert "PartitionFilters: []" not in get_executed_plan(df)


def test_upsert_keeps_highest_seq_regardless_of_arrival_order(store, lines):
    store.upsert(
        LINES_TABLE,
        lines((2024, 1, "a", 5), (2024, 1, "b", 5), (2024, 2, "a", 1)),
        LINE_KEY,
    )
    for _ in range(2):
        affected_partitions = store.upsert(
            LINES_TABLE,
            lines((2024, 1, "a", 4), (2024, 1, "b", 6), (2024, 1, "c", 1)),
            LINE_KEY,
        )
    assert affected_partitions == [(2024, 1)]
    stored_rows = collect_sorted_rows(
        store.read(LINES_TABLE), "week", "player_id", "seq"
    )
    assert stored_rows == [(1, "a", 5), (1, "b", 6), (1, "c", 1), (2, "a", 1)]


def test_insert_new_skips_existing_keys(store, lines):
    store.insert_new(LINES_TABLE, lines((2024, 1, "a", 1)), ["seq"])
    store.insert_new(LINES_TABLE, lines((2024, 1, "a", 1), (2024, 1, "a", 2)), ["seq"])
    assert collect_sorted_rows(store.read(LINES_TABLE), "seq") == [(1,), (2,)]


def test_append_ignores_uncommitted_files_from_interrupted_write(store, lines):
    log_table = Table("log", LINES_SCHEMA)
    uncommitted_path = (
        f"{store.path(log_table)}/_temporary/0/task_202401010000_0001_m_000000"
    )
    lines((2024, 1, "a", 1)).write.parquet(uncommitted_path)
    store.insert_new(log_table, lines((2024, 1, "a", 1)), ["seq"])
    assert store.read(log_table).count() == 1


def test_extend_groups_returns_complete_groups_and_deduplicates_rows(store, lines):
    store.extend_groups(
        LINES_TABLE, lines((2024, 1, "a", 1), (2024, 1, "b", 2)), LINE_KEY
    )
    for _ in range(2):
        groups_df = store.extend_groups(
            LINES_TABLE, lines((2024, 1, "a", 3), (2024, 1, "a", 3)), LINE_KEY
        )
        assert collect_sorted_rows(groups_df, "seq") == [(1,), (3,)]
    assert collect_sorted_rows(store.read(LINES_TABLE), "seq") == [(1,), (2,), (3,)]


def test_replace_by_key_moves_and_deletes_rows_across_partitions(store, lines, frame):
    store.write(
        LINES_TABLE,
        lines((2022, 1, "moves", 1), (2023, 1, "goes", 2), (2023, 1, "stays", 3)),
    )
    store.replace(
        LINES_TABLE,
        lines((2024, 1, "moves", 4)),
        frame("player_id string", ("moves",), ("goes",)),
    )
    assert collect_sorted_rows(store.read(LINES_TABLE), "season", "player_id") == [
        (2023, "stays"),
        (2024, "moves"),
    ]


def test_rewrite_clears_listed_partitions_without_new_rows(store, lines):
    store.write(
        LINES_TABLE, lines((2024, 1, "a", 1), (2024, 2, "b", 2), (2024, 3, "c", 3))
    )
    store.rewrite(LINES_TABLE, lines((2024, 1, "d", 4)), [(2024, 1), (2024, 2)])
    assert collect_sorted_rows(store.read(LINES_TABLE), "player_id") == [("c",), ("d",)]


@pytest.mark.parametrize("moves_done", [0, 1, 2, 3])
def test_upsert_recovers_from_interrupted_commit_without_data_loss(
    store, lines, monkeypatch, moves_done
):
    original_move = FileSystem.move
    remaining_moves = iter(range(moves_done))

    def move_or_interrupt(*args):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(*args)

    store.write(
        LINES_TABLE, lines((2024, 1, "old", 1), (2024, 1, "a", 2), (2024, 2, "a", 3))
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(FileSystem, "move", move_or_interrupt)
        store.upsert(LINES_TABLE, lines((2024, 1, "a", 4), (2024, 2, "a", 5)), LINE_KEY)
    store.upsert(LINES_TABLE, lines((2024, 1, "newer", 6)), LINE_KEY)
    assert collect_sorted_rows(store.read(LINES_TABLE), "seq") == [
        (1,),
        (4,),
        (5,),
        (6,),
    ]


@pytest.fixture
def clustered(store, lines, monkeypatch) -> Table:
    """Create a clustered table with 2,000 players in one week partition and 100 rows per file."""
    monkeypatch.setattr(store_module, "ROWS_PER_FILE", 100)
    table = Table("clustered", LINES_SCHEMA, ("season", "week"), cluster_by="player_id")
    store.write(
        table, lines(*[(2024, 1, f"p{n * 7 % 2000:04}", 1) for n in range(2000)])
    )
    return table


def count_rows_by_file(directory: str) -> dict[str, int]:
    return {
        file.name: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*")
    }


@pytest.mark.parametrize("merge", ["upsert", "replace"])
def test_single_row_update_rewrites_one_file_once(
    store, lines, clustered, monkeypatch, merge
):
    files_before = count_rows_by_file(store.path(clustered))
    original_save = Store._save
    save_calls = []
    monkeypatch.setattr(
        Store, "_save", lambda *args: save_calls.append(original_save(*args))
    )
    update_df = lines((2024, 1, "p1234", 2))
    getattr(store, merge)(
        clustered,
        update_df,
        LINE_KEY if merge == "upsert" else update_df.select(*LINE_KEY),
    )
    files_after = count_rows_by_file(store.path(clustered))
    assert len(files_before.keys() - files_after.keys()) == len(save_calls) == 1
    assert [
        row_count for file, row_count in files_after.items() if file not in files_before
    ] == [100]
    assert collect_sorted_rows(store.read(clustered), "count(*)", "sum(seq)") == [
        (2000, 2001)
    ]


def test_upsert_skips_stale_rows_and_appends_new_rows_without_rewriting_files(
    store, lines, clustered
):
    files_before = count_rows_by_file(store.root)
    store.upsert(clustered, lines((2024, 1, "p1234", 1)), LINE_KEY)
    assert count_rows_by_file(store.root) == files_before
    store.upsert(clustered, lines((2024, 1, "p1234 new", 1)), LINE_KEY)
    assert [
        row_count
        for file, row_count in count_rows_by_file(store.root).items()
        if file not in files_before
    ] == [1]


def test_read_matching_pushes_down_predicates_for_small_key_sets(
    spark, store, frame, clustered
):
    matched_df = store.read_matching(
        clustered, frame("player_id string", ("p0001",), ("p1999",))
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "LessThanOrEqual(player_id,p0001)" in get_executed_plan(matched_df)
    assert collect_sorted_rows(matched_df, "player_id") == [("p0001",), ("p1999",)]


def test_compaction_merges_small_files_and_skips_full_files(store, lines, clustered):
    full_files = count_rows_by_file(store.path(clustered))
    for player_id in "abc":
        store.upsert(clustered, lines((2024, 1, player_id, 1)), LINE_KEY)
    store.compact(clustered)
    files_after = count_rows_by_file(store.path(clustered))
    assert full_files.items() <= files_after.items() and sorted(
        files_after.values()
    ) == [3, *full_files.values()]


def test_store_path_supports_special_characters(spark, tmp_path, lines):
    store = Store(spark, tmp_path / "my store+1%20é")
    for seq in (1, 2):
        store.upsert(LINES_TABLE, lines((2024, 1, "a", seq)), LINE_KEY)
    assert collect_sorted_rows(store.read(LINES_TABLE), "seq") == [(2,)]


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "table")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 settings"):
        collect_small(spark.range(3), "settings", limit=2)
