"""Helpers for writing small landing tables. All test players, leagues and payloads are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_COLUMNS_BY_TYPE = {
    "int64": "seq page file_id",
    "int32": "season week teams starters passing_tds rushing_tds receptions receiving_tds",
    "double": "passing_yards interceptions rushing_yards receiving_yards fumbles_lost weight",
    "timestamp[us]": "landed_at",
}
_COLUMN_TYPES = {
    name: dtype for dtype, names in _COLUMNS_BY_TYPE.items() for name in names.split()
}

COLUMNS = {
    "weekly_stats": "seq player_id season week recent_team opponent_team passing_yards passing_tds "
    "interceptions rushing_yards rushing_tds receptions receiving_yards receiving_tds "
    "fumbles_lost landed_at",
    "season_rosters": "seq season player_id gsis_it_id sleeper_id player_name first_name last_name "
    "position",
    "adp_payloads": "seq landed_at season source teams page content_type payload",
    "adp_files": "file_id landed_at season file_name content",
    "projection_payloads": "seq landed_at season week page payload",
    "team_roster_payloads": "seq landed_at team payload",
    "league_payloads": "seq landed_at league_id payload",
    "league_user_payloads": "seq landed_at league_id payload",
    "matchup_payloads": "seq landed_at league_id week payload",
    "scoring_rules": "format_name stat weight",
    "roster_settings": "lineup_name slot starters",
}

DEFAULTS = {"landed_at": datetime(2024, 9, 1), "season": 2024, "week": 1, "page": 1}


def land(folder: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table. Any other missing tables are created empty."""
    for table, names in COLUMNS.items():
        path = Path(folder) / f"{table}.parquet"
        if table in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            schema = pa.schema(
                [(name, _COLUMN_TYPES.get(name, "string")) for name in names.split()]
            )
            rows = pa.Table.from_pylist(
                [DEFAULTS | row for row in tables.get(table, [])], schema
            )
            pq.write_table(rows, path / f"part-{len(list(path.iterdir())):03}.parquet")
    return str(folder)


def line(seq: int, player_id: str | None, yards: float | None, **overrides) -> dict:
    """Build a box score row worth ``yards / 10`` fantasy points."""
    return {"seq": seq, "player_id": player_id, "rushing_yards": yards, **overrides}


def make_roster_row(number: int, position: str | None = "RB", **overrides) -> dict:
    """Build the roster row for player ``number``: stats ID 00-N, host ID hN, name Player N."""
    ids = {"player_id": f"00-{number}", "sleeper_id": f"h{number}"}
    return {
        "seq": number,
        **ids,
        "player_name": f"Player {number}",
        "position": position,
        **overrides,
    }


def response(seq: int, body: object, **request) -> dict:
    """Build a raw API response row, serialising ``body`` as JSON unless it is a string or None."""
    payload = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"seq": seq, "payload": payload, **request}


def make_projection_page(points_by_id: dict[str, float], position: str = "QB") -> dict:
    """Build a projection page with the given points for each feed ID, all from rushing yards."""
    players = {
        feed_id: {
            "playerID": feed_id,
            "pos": position,
            "Rushing": {"rushYds": 10 * points},
            "fantasyPointsDefault": {"PPR": str(points)},
        }
        for feed_id, points in points_by_id.items()
    }
    return {"body": {"playerProjections": players}}


def league(seq: int, league_id: str, season: object = 2024, **settings) -> dict:
    body = {
        "league_id": league_id,
        "season": season,
        "scoring_settings": {"rush_yds": 0.1},
    }
    return response(seq, body | settings, league_id=league_id)


def make_adp_snapshot(
    seq: int, adp_by_name: dict[str, object], teams: int = 12, **request
) -> dict:
    """Build a snapshot of the grouped ADP feed."""
    entries = [
        {"name": name, "pos": "RB", "adp": adp} for name, adp in adp_by_name.items()
    ]
    return response(seq, entries, source="grouped", teams=teams, **request)


def scores(seq: int, league_id: str, *points: float, **request) -> dict:
    """Build a matchup payload that pairs teams 1 and 2, teams 3 and 4, and so on."""
    teams = [
        {"roster_id": index + 1, "matchup_id": index // 2 + 1, "points": value}
        for index, value in enumerate(points)
    ]
    return response(seq, teams, league_id=league_id, **request)
