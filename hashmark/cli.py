"""Command-line interface: one subcommand per job, with options derived from the job's signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from hashmark.errors import MissingDataError, RejectedInputError
from hashmark.jobs import (
    boards,
    ingest,
    quarantine,
    seasons,
    sync,
    team_history,
    user_files,
)
from hashmark.operators.valuation import Tiering
from hashmark.plans.catalog import discover_queries
from hashmark.rules import BOARD_LENGTH
from hashmark.session import build_session
from hashmark.sources import tables
from hashmark.sources.adp_feeds import SOURCES
from hashmark.sources.landing import Landing
from hashmark.sources.stats import read_stats
from hashmark.sources.store import Store, Table
from hashmark.streaming import health, market, projections, scoreboard, stats
from hashmark.streaming.inbox import LandingStreamSource

STREAMS = {
    "scored-weeks": stats.maintain_scored_weeks,
    "leaderboard": stats.maintain_leaderboard,
    "weekly-boards": projections.maintain_weekly_boards,
    "projection-vs-actual": projections.maintain_projection_vs_actual,
    "scoreboard": scoreboard.maintain_scoreboard,
    "adp-alerts": market.maintain_adp_alerts,
    "feed-health": health.maintain_feed_health,
}

# Sort keys for printed results. Columns missing from a result are skipped.
DISPLAY_ORDER = (
    "file_id",
    "league_id",
    "teams",
    "season",
    "week",
    "board_rank",
    "tier",
)


def _ingest_all_adp_sources(
    landing: Landing,
    store: Store,
    seasons: Sequence[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the latest ADP for every source and league size."""
    return ingest.ingest_adp(
        landing, store, seasons, source=None, teams=None, strict=strict
    )


def _merge_stats(landing: Landing, store: Store, path: str) -> DataFrame:
    """Merge box scores from a path into the stored tables and list players whose value changed."""
    return seasons.merge_stat_lines(landing, store, read_stats(landing.spark, path))


def _compact(store: Store) -> None:
    """Compact small files in every stored table. No job or stream may write concurrently."""
    for _, table in inspect.getmembers(
        tables, lambda member: isinstance(member, Table)
    ):
        store.compact(table)


def _run_query(landing: Landing, query: str) -> DataFrame:
    """Run a predefined query over the entire landing directory."""
    return discover_queries()[query](landing.spark, landing.root)


def _run_stream(
    landing: Landing, store: Store, stream: str, every: str | None = None
) -> None:
    """Run a streaming query that updates a stored table from newly landed files."""
    STREAMS[stream](LandingStreamSource(landing, every), store).awaitTermination()


COMMANDS: dict[str, Callable[..., DataFrame | None]] = {
    "crosswalk": ingest.load_crosswalk,
    "ingest-stats": ingest.ingest_weekly_stats,
    "ingest-adp": ingest.ingest_adp,
    "ingest-all-adp": _ingest_all_adp_sources,
    "adp-snapshots": ingest.read_adp_snapshots,
    "ingest-projections": ingest.ingest_projections,
    "ingest-directory": ingest.ingest_player_directory,
    "ingest-leagues": ingest.ingest_leagues,
    "ingest-teams": ingest.ingest_league_teams,
    "ingest-rosters": ingest.ingest_rosters_weekly,
    "quarantine": quarantine.quarantine_all,
    "sync": sync.sync_leagues,
    "season-totals": seasons.store_season_totals,
    "season-vor": seasons.store_season_values,
    "rebuild": sync.rebuild_history,
    "backfill": sync.backfill_history,
    "merge-stats": _merge_stats,
    "team-history": team_history.load_team_history,
    "draft-board": boards.draft_board,
    "draft-board-from-file": user_files.draft_board_from_file,
    "draft-boards-from-files": user_files.draft_boards_from_landed_files,
    "import-adp": user_files.import_path,
    "unusable-files": user_files.unusable_files,
    "weekly-board": boards.weekly_board,
    "weekly-top": boards.weekly_top,
    "season-board": boards.season_board,
    "compact": _compact,
    "query": _run_query,
    "follow": _run_stream,
}


def _parse_tiering(text: str) -> Tiering:
    method, _, size = text.partition(":")
    try:
        return Tiering(method, float(size))
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Maps each job parameter to its CLI flag and argparse keyword arguments.
OPTIONS = {
    "landing": ("--landing", {"help": "folder of landed tables"}),
    "store": ("--store", {"help": "folder of stored tables"}),
    "seasons": ("--season", {"type": int, "nargs": "+", "help": "default: all"}),
    "season": ("--season", {"type": int}),
    "weeks": ("--week", {"type": int, "nargs": "+"}),
    "league_ids": ("--league", {"nargs": "+", "help": "default: all"}),
    "teams": ("--teams", {"type": int, "help": "league size, default 12"}),
    "source": ("--source", {"choices": SOURCES, "help": "ADP feed, default grouped"}),
    "path": ("--path", {"help": "file or folder to read"}),
    "rules": (
        "--rules",
        {"type": json.loads, "help": 'weights, as in {"pass_tds": 6}'},
    ),
    "starters": (
        "--starters",
        {"type": json.loads, "help": 'line-up, as in {"qb": 2}'},
    ),
    "tiering": (
        "--tiers",
        {"type": _parse_tiering, "help": "quantile:0.2 (default) or fixed:20"},
    ),
    "length": ("--length", {"type": int, "help": "rows per board"}),
    "max_steps": (
        "--max-steps",
        {"type": int, "help": "stop after this many stage-seasons"},
    ),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail on any rejected payload"},
    ),
    "every": ("--every", {"help": "keep running at this interval, as in '1 minute'"}),
    "stream": ("--stream", {"choices": STREAMS}),
    "query": (
        "--name",
        {
            "choices": sorted(discover_queries()),
            "metavar": "QUERY",
            "help": "%(choices)s",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hashmark", description="Fantasy-football analytics"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            flag, kwargs = OPTIONS[parameter.name]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                dest=parameter.name,
                required=required,
                default=argparse.SUPPRESS,
                **kwargs,
            )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=BOARD_LENGTH, help="rows to print"
        )
    return parser


def _show_result(df: DataFrame, num_rows: int) -> None:
    sort_cols = [asc_nulls_last(name) for name in DISPLAY_ORDER if name in df.columns]
    if "vor" in df.columns:
        sort_cols.append(desc_nulls_last("vor"))
    rounded = {name: F.round(name, 2) for name, dtype in df.dtypes if dtype == "double"}
    (df.orderBy(*sort_cols) if sort_cols else df).withColumns(rounded).show(
        num_rows, truncate=40
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job, output, num_rows = (arguments.pop(name) for name in ("job", "output", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    for name, cls in (("landing", Landing), ("store", Store)):
        if name in arguments:
            arguments[name] = cls(spark, arguments[name])
    try:
        result = job(**arguments)
    except (
        AnalysisException,
        MissingDataError,
        RejectedInputError,
        ValueError,
    ) as error:
        print(f"hashmark: {error}", file=sys.stderr)
        return 1
    if result is not None and output:
        result.write.parquet(output)
    elif result is not None and num_rows:
        _show_result(result, num_rows)
    return 0
