import pytest

from hashmark.cli import COMMANDS, build_parser, main
from tests.support.frames import collect_sorted_rows
from tests.support.landed import land, line, make_roster_row, make_adp_snapshot


@pytest.fixture
def folders(landing, store):
    land(
        landing.root,
        season_rosters=[make_roster_row(1), make_roster_row(2)],
        weekly_stats=[line(1, "1", 300), line(2, "2", 100)],
        adp_payloads=[make_adp_snapshot(1, {"Player 1": 4})],
    )
    return ["--store", store.root, "--landing", landing.root]


def test_pipeline_prints_draft_board_from_raw_stats(folders, capsys):
    quiet_args = ["--season", "2024", "--show", "0"]
    assert main(["ingest-stats", *folders, *quiet_args]) == 0
    assert (
        main(["season-totals", *folders[:2], *quiet_args, "--rules", '{"rush_yds": 1}'])
        == 0
    )
    assert (
        main(
            [
                "season-vor",
                *folders,
                *quiet_args,
                "--teams",
                "10",
                "--tiers",
                "fixed:20",
            ]
        )
        == 0
    )
    assert main(["draft-board", *folders, "--season", "2024"]) == 0
    first_row = [
        cell.strip()
        for cell in capsys.readouterr().out.splitlines()[3].split("|")[1:-1]
    ]
    assert first_row == [
        "2024",
        "1",
        "h1",
        "Player 1",
        "RB",
        "300.0",
        "200.0",
        "1",
        "4.0",
        "50.0",
    ]


def test_query_writes_parquet_output(spark, folders, tmp_path):
    output = str(tmp_path / "result")
    assert (
        main(["query", *folders[2:], "--name", "weekly_profile", "--output", output])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [(2, [2024], 2, 10, 30)]


def test_job_with_missing_input_reports_error(folders, capsys):
    assert main(["season-board", *folders, "--season", "2024"]) == 1
    assert "No totals for [2024]" in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command, "--help"])
    assert "--output" in capsys.readouterr().out
