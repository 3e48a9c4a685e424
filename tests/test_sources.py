"""Layouts, files and undeclared fields. The broken payloads and files are made up for the tests."""

import gzip

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hashmark import Landing, SchemaError
from hashmark.jobs.sync import backfill_history
from hashmark.session import REQUIRED_SETTINGS, STARTUP_SETTINGS
from hashmark.sources.adp_feeds import ADP_FEED, market_entries
from hashmark.sources.adp_files import (
    explode_file_entries,
    get_rejected_files,
    read_adp_files,
    validate_files,
)
from hashmark.sources.leagues import (
    LEAGUE_FEED,
    USER_FEED,
    current_leagues,
    parse_league_teams,
)
from hashmark.sources.projections import (
    PROJECTION_FEED,
    explode_projected_stats,
    parse_projection_entries,
)
from hashmark.sources.rosters import canonical_listings, read_rosters
from hashmark.sources.stats import canonical_lines, get_latest_lines, read_stats
from tests.support.frames import collect_sorted_rows, collect_as_dict
from tests.support.landed import land, line, response


def screened(landing, feed, *responses):
    land(landing.root, **{feed.table: list(responses)})
    return feed.screen(landing.read(feed.table))


def test_stats_use_preferred_id_column_and_default_missing_columns_to_zero(frame):
    raw_df = frame(
        "seq long, season int, week int, player_id string, gsis_id string, "
        "rushing_yards double, rec_rec int",
        (1, 2024, 1, "x", "00-07", float("inf"), 3),
        (2, 2024, 1, "x", None, 5.0, None),
    )
    rows = collect_sorted_rows(
        canonical_lines(raw_df), "gsis_id", "rush_yds", "rec_rec", "pass_yds"
    )
    assert rows == [("7", None, 3, 0), (None, 5, None, 0)]


def test_csv_stats_preserve_whitespace_and_distinguish_empty_from_null(spark, tmp_path):
    rows = ['1,2024,1," 01",7', '2,2024,1,"",NaN', "3,2024,1,,oops", '4,2024,1,"a\nb",']
    (tmp_path / "old.csv").write_text(
        "\n".join(["seq,season,week,gsis_it_id,rushing_yards", *rows])
    )
    stats_df = canonical_lines(read_stats(spark, str(tmp_path / "old.csv")))
    expected = [(1, "01", 7), (2, "", None), (3, None, None), (4, "a\nb", None)]
    assert collect_sorted_rows(stats_df, "seq", "gsis_id", "rush_yds") == expected


@pytest.mark.parametrize(
    "read, conform", [(read_stats, canonical_lines), (read_rosters, canonical_listings)]
)
def test_missing_id_column_raises_schema_error(spark, frame, tmp_path, read, conform):
    path = str(tmp_path / "files")
    frame(
        "seq long, season int, week int, sleeper_id string", (1, 2024, 1, "1")
    ).write.parquet(path)
    with pytest.raises(SchemaError, match="no id column"):
        conform(read(spark, path))


@pytest.mark.parametrize("names", ["abc", "cba"])
def test_backfill_loads_mixed_schemas_in_any_file_order(spark, store, tmp_path, names):
    def write_parquet(table: str, file_name: str, **row) -> None:
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist([row]),
            tmp_path / f"{table}.parquet" / f"[{file_name}]",
        )

    first, second, third = names
    base_row = {"season": 2023, "week": 1}
    write_parquet(
        "weekly_stats", first, seq=1, **base_row, player_id="00-1", rushing_yards=100
    )
    base_row = {"season": 2024, "week": 1, "player_id": "x"}
    write_parquet(
        "weekly_stats",
        second,
        seq=3,
        **base_row,
        gsis_id=1,
        rush_yds=100.0,
        fumbles_lost=2,
    )
    legacy_csv = b"gsis_it_id,seq,season,week,receptions\n1,2,2024,1,90\n1,4,2024,2,4\n"
    (tmp_path / "weekly_stats.parquet" / f"{third}.gz").write_bytes(
        gzip.compress(legacy_csv)
    )
    player = {
        "sleeper_id": "h1",
        "position": "RB",
        "first_name": "Ana",
        "last_name": "Marsh",
    }
    write_parquet("season_rosters", first, seq=1, season=2023, gsis_id="1", **player)
    write_parquet(
        "season_rosters",
        second,
        seq=2,
        season=2024,
        player_id="1",
        player_name="A. M.",
        **player,
    )

    for _ in range(2):
        values_df = backfill_history(Landing(spark, tmp_path), store)
        assert collect_sorted_rows(
            values_df, "season", "full_name", "fantasy_pts_season"
        ) == [
            (2023, "Ana Marsh", 10),
            (2024, "A. M.", 8),
        ]
    write_parquet("weekly_stats", "nameless", seq=5, season=2024, week=3)
    with pytest.raises(SchemaError, match="nameless.*no id column"):
        Landing(spark, tmp_path).stats()


def test_landing_applies_only_required_spark_settings(spark, tmp_path):
    session = spark.newSession()
    for key in STARTUP_SETTINGS:
        if session.conf.isModifiable(key):
            session.conf.unset(key)
    conf_before = session.conf.getAll
    Landing(session, tmp_path)
    assert session.conf.getAll == conf_before | REQUIRED_SETTINGS


@pytest.mark.parametrize(
    "weeks, expected", [(None, [(1,), (18,)]), ([19], [(19,)]), ([], [])]
)
def test_week_filter_defaults_to_regular_season(landing, weeks, expected):
    land(
        landing.root,
        weekly_stats=[line(week, "1", 0, week=week) for week in (0, 1, 18, 19)],
    )
    assert (
        collect_sorted_rows(get_latest_lines(landing.stats(), weeks), "week")
        == expected
    )


@pytest.mark.parametrize(
    "names, expected",
    [
        ({"display_name": None, "player_name": "B"}, None),
        ({"player_name": "B", "first_name": "F", "last_name": "L"}, "B"),
        ({"first_name": "F", "last_name": "L"}, "F L"),
    ],
)
def test_rosters_use_preferred_name_column_and_cast_numeric_ids_to_digit_strings(
    frame, names, expected
):
    schema = "seq long, season int, gameday_id long, sleeper_id double, position string"
    raw_df = frame(
        ", ".join([schema, *[f"{column} string" for column in names]]),
        (1, 2024, 9, 4046.0, "QB", *names.values()),
    )
    assert collect_sorted_rows(canonical_listings(raw_df)) == [
        (2024, "9", "4046", expected, "QB", 1)
    ]


def test_adp_payloads_get_first_matching_rejection_reason(landing):
    validated_df = screened(
        landing,
        ADP_FEED,
        response(1, None, source="legacy"),
        response(2, "", source="csv"),
        response(3, "Player,Pos,ADP", source="csv", content_type="text/html"),
        response(4, '{"overall": [', source="keyed"),
        response(5, "Player,Pos,AVG", source="csv", content_type="text/csv"),
        response(
            6,
            {"players": {}, "overall": [{"name": "A", "position": "QB", "adp": 1}]},
            source="keyed",
        ),
        response(7, [{"name": "A", "adp": 1}], source="grouped"),
        response(8, "Player,Pos,ADP", source="csv", content_type="text/csv"),
    )
    reasons = [
        "unknown_source",
        "empty",
        "not_csv",
        "bad_json",
        *["bad_shape"] * 3,
        None,
    ]
    assert collect_as_dict(validated_df, "seq", "reason") == dict(enumerate(reasons, 1))


def test_grouped_entries_are_parsed_from_top_level_arrays_in_document_order(landing):
    body = {
        "status": "ok",
        "meta": {"deep": [{"name": "No", "pos": "K", "adp": 1}]},
        "RB": [
            {
                "name": "B",
                "full_name": "Bo",
                "pos": "RB",
                "overall": "N/A",
                "average_pick": 2,
            }
        ],
        "QB": [
            7,
            {"player_name": "Al", "position": "QB", "adp": None, "overall": "1.5"},
        ],
    }
    accepted_df = ADP_FEED.accepted(
        screened(landing, ADP_FEED, response(1, body, source="grouped"))
    )
    entries = collect_sorted_rows(
        market_entries(accepted_df), "entry_no", "full_name", "position", "adp"
    )
    assert entries == [(1, "Bo", "RB", None), (2, "Al", "QB", 1.5)]


def test_projected_stats_are_prefixed_and_keep_last_case_insensitive_duplicate(landing):
    player = {
        "Passing": {"passyds": 1, "PassYds": "250.5", "new": "N/A"},
        "Receiving": [],
    }
    page = response(1, {"body": {"playerProjections": {"k": player}}})
    stats = collect_as_dict(
        explode_projected_stats(screened(landing, PROJECTION_FEED, page)),
        "stat",
        "value",
    )
    assert stats == {"pass_passyds": 250.5, "pass_new": None, "fumbles_lost": 0}


@pytest.mark.parametrize("other", [None, 7, "", '{"playerID": "text"}', [{}]])
def test_non_object_projection_entries_are_skipped(landing, other):
    page = response(
        1, {"body": {"playerProjections": {"a": other, "b": {}, "c": {"playerID": 3}}}}
    )
    entries_df = parse_projection_entries(
        PROJECTION_FEED.newest(screened(landing, PROJECTION_FEED, page))
    )
    assert collect_sorted_rows(entries_df, "entry_no", "player_id") == [
        (1, None),
        (2, "3"),
    ]


def test_adp_files_parse_to_same_rows_in_all_supported_formats(spark, tmp_path):
    record_json = '{"full_name": "Zoë", "position": "QB", "adp": "1.5"}'
    columnar_json = '{"adp": {"7": 1.5, "8": 2}, "position": {"7": "QB"}, "full_name": {"7": "Zoë"}}'
    files = {
        "my ranks+1%.CSV": "\N{ZERO WIDTH NO-BREAK SPACE}adp,position,full_name\r\n1.5,QB,Zoë",
        "rows.json": f"[\n{record_json}\n]",
        "für.json": columnar_json,
        "lines.ndjson": f"\n{record_json}\n",
        "cut.ndjson": f"{record_json}\n{record_json[:9]}",
        "header.csv": "name,pos,pick",
        "blank.csv": "",
        "ranks.txt": "full_name,position,adp",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    validated_df = validate_files(read_adp_files(spark, str(tmp_path), 2024))
    assert (
        collect_sorted_rows(explode_file_entries(validated_df).drop("file_id"))
        == [(2024, 1, "Zoë", "QB", 1.5, None)] * 4
    )
    assert collect_as_dict(get_rejected_files(validated_df), "file_name", "reason") == {
        "cut.ndjson": "bad_json",
        "header.csv": "bad_shape",
        "blank.csv": "empty",
        "ranks.txt": "unsupported_extension",
    }


def parse_first_team(landing, *users):
    payloads_df = USER_FEED.newest(
        screened(landing, USER_FEED, response(1, list(users), league_id="L"))
    )
    return parse_league_teams(payloads_df).orderBy("entry_no").first().asDict()


def test_undeclared_user_fields_are_flattened_at_any_depth(landing):
    metadata = {"mascot": {"level": 3, "a": {"b": {"c": {"d": True}}}}, "my key": "x"}
    team = parse_first_team(
        landing, {"user_id": 1, "league_id": "other", "tags": [1], "metadata": metadata}
    )
    assert {name: value for name, value in team.items() if value is not None} == {
        "league_id": "L",
        "entry_no": 1,
        "team_id": "1",
        "feed_league_id": "other",
        "metadata_mascot_a_b_c_d": True,
        "metadata_mascot_level": 3,
        "metadata_my key": "x",
        "tags": ["1"],
    }


def test_valid_payloads_with_very_long_strings_numbers_or_keys_are_accepted(landing):
    large_fields = [
        f'"charter": "{"x" * 21_000_000}"',
        f'"n": {"9" * 1100}',
        f'"{"k" * 60_000}": 1',
    ]
    settings = '"season": 2024, "scoring_settings": {}, "rostersettings": {"qb": 2}'
    payloads = [
        response(n, f'{{{field}, "league_id": {n}, {settings}}}', league_id="L")
        for n, field in enumerate([*large_fields, f"{large_fields[2]},"])
    ]
    validated_df = screened(landing, LEAGUE_FEED, *payloads)
    assert collect_as_dict(validated_df, "seq", "reason") == {
        0: None,
        1: None,
        2: None,
        3: "bad_json",
    }
    lineups = collect_as_dict(
        current_leagues(LEAGUE_FEED.accepted(validated_df)), "league_id", "lineup"
    )
    assert lineups == dict.fromkeys("012", {"QB": 2})
