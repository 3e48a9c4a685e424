"""Generate a small landing dataset with far more data quality issues than real feeds have.

All data is synthetic, including the deliberately corrupted payloads.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from tests.support.landed import land

SEASONS = (2021, 2022, 2023, 2024)
WEEKS = (1, 2, 3, 6, 19)
PLAYERS = range(1, 131)
LEAGUES = [str(9223372036854775800 + number) for number in range(12)]

_FIRST_NAMES = (
    "Ana",
    "Bo",
    "José",
    "Jose\N{COMBINING ACUTE ACCENT}",
    "D'Arc",
    'Al "Ace"',
    "Li,",
    "Øy",
)
_LAST_NAMES = (
    "Marsh",
    "Marsch",
    "Oakes Jr.",
    "Oakes",
    "Quill III",
    "Ng",
    "Vale-Ives",
    "雷",
)
_POSITIONS = ("QB", "QB", "RB", "RB", "RB", "WR", "WR", "TE", "K", "LB")
_WRONG_TYPES = (None, True, [], {"a": 1})
_INVALID_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "<html>busy</html>",
    '{"error": "slow down"}',
    "[1]",
    '"text"',
)


class _MessyDataGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.seqs = count(1)

    def rarely(
        self, default: object, *anomalies: object, chance: float = 0.1
    ) -> object:
        return (
            self.random.choice(anomalies) if self.random.random() < chance else default
        )

    def delivery(self, **columns: object) -> dict:
        landed_at = datetime(2024, 11, 20) + timedelta(
            days=self.random.choice((0, 0, 1, 5, 50))
        )
        return {"seq": next(self.seqs), "landed_at": landed_at, **columns}

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def spoilt(self, text: str) -> str | None:
        return self.rarely(
            text, text[:-3], text + " x", text + text, *_INVALID_PAYLOADS, chance=0.2
        )

    def response(self, body: object, **request: object) -> dict:
        text = json.dumps(
            body, ensure_ascii=self.random.random() < 0.5, indent=self.rarely(None, 1)
        )
        return self.delivery(payload=self.spoilt(text), **request)

    def sparse(self, **members: object) -> dict:
        return {
            key: value for key, value in members.items() if self.random.random() > 0.04
        }

    def number(self, value: float) -> object:
        return self.rarely(
            self.rarely(value, str(value), chance=0.5), "", "N/A", 0, *_WRONG_TYPES
        )

    def stats_id(self, player: int) -> str | None:
        clean_id = f"00-{player:04}"
        padded_ids = (f" {clean_id}", f"{clean_id}\t", f"{clean_id}\N{NO-BREAK SPACE}")
        return self.rarely(clean_id, str(player), *padded_ids, "00-000", "", None)

    def host_id(self, player: int) -> str:
        return str(self.rarely(player, 1, 2, player + 1, chance=0.06) * 7)

    def name(self, player: int) -> str:
        middle = "" if player < 64 else "Kay" * (player // 64) + " "
        return f"{_FIRST_NAMES[player % 8]} {middle}{_LAST_NAMES[player // 8 % 8]}"

    def position(self, player: int) -> str | None:
        clean_position = _POSITIONS[player % 10]
        return self.rarely(
            clean_position, clean_position.lower(), f"{clean_position} ", "TE", None
        )

    def weekly_stats(self) -> list[dict]:
        def sample_int(max_steps: int, step: int = 1) -> int | None:
            return self.rarely(step * self.random.randint(0, max_steps), None, -1)

        def sample_float(max_steps: int, step: int = 1) -> float | None:
            return self.rarely(
                sample_int(max_steps, step),
                float("nan"),
                float("inf"),
                0.5,
                chance=0.05,
            )

        player_pool = [*PLAYERS, 999, *[5] * 6]
        return self.redelivered(
            [
                self.delivery(
                    player_id=self.stats_id(player),
                    season=season,
                    week=week,
                    recent_team=self.rarely(f"C{player % 6}", None),
                    opponent_team=self.rarely(f"C{(player + week) % 6}", None),
                    passing_yards=sample_float(3, 25),
                    passing_tds=sample_int(1),
                    interceptions=sample_float(1),
                    rushing_yards=sample_float(1 + player % 7, 20),
                    rushing_tds=sample_int(1),
                    receptions=sample_int(2, 2),
                    receiving_yards=sample_float(2, 10),
                    receiving_tds=sample_int(0),
                    fumbles_lost=sample_float(1),
                )
                for season in SEASONS
                for week in WEEKS
                for player in self.random.choices(player_pool, k=170)
            ]
        )

    def season_rosters(self) -> list[dict]:
        return [
            self.delivery(
                season=season,
                player_id=self.stats_id(player),
                gsis_it_id=self.rarely(str(player + 500), None),
                sleeper_id=self.rarely(self.host_id(player), None, "", chance=0.04),
                player_name=self.rarely(self.name(player), None, self.name(3)),
                first_name=self.rarely(_FIRST_NAMES[player % 8], None),
                last_name=self.rarely(_LAST_NAMES[player // 8 % 8], None),
                position=self.position(player),
            )
            for season in (*SEASONS, 2025)
            for player in (*PLAYERS, *self.random.sample(PLAYERS, 20))
        ]

    def quotes(self) -> list[tuple]:
        adp_entries = []
        for player in self.random.choices(
            PLAYERS[:50], k=self.rarely(25, 0, 1, chance=0.2)
        ):
            name = self.name(player)
            typos = (
                name.upper(),
                name[1:],
                name[:2] + "xq" + name[2:],
                f" {name}",
                "Jr.",
                "Zzzzzz",
            )
            raw_name = self.rarely(name, *typos, None, chance=0.3)
            adp_entries.append(
                (
                    raw_name,
                    self.position(player),
                    self.number(self.random.randint(2, 80) / 2),
                )
            )
        return adp_entries

    def csv_text(self, header: tuple[str, ...]) -> str:
        column_order = self.random.sample(range(4), 4)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.random.choice(("\n", "\r\n", "\n\n")),
            quoting=self.random.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL)),
        )
        writer.writerow(
            [(*self.rarely(header, ("a", "b", "c")), "memo")[i] for i in column_order]
        )
        for entry in self.quotes():
            writer.writerow(
                [(*entry, "x,y")[i] for i in column_order][: self.rarely(4, 2)]
            )
        return buffer.getvalue()

    def records(self, *aliases: tuple[str, ...]) -> list[dict]:
        return [
            self.sparse(
                **{
                    key: self.rarely(value, *_WRONG_TYPES, chance=0.05)
                    for keys, value in zip(aliases, entry)
                    for key in self.random.choices(keys, k=2)
                }
            )
            for entry in self.quotes()
        ]

    def adp_payloads(self) -> list[dict]:
        keyed_aliases = (("name",), ("position",), ("adp",))
        grouped_aliases = (
            ("full_name", "name", "player_name"),
            ("position", "pos"),
            ("adp", "overall"),
        )
        rows = []
        for season, page in [
            (season, page) for season in SEASONS[1:] for page in (1, 2)
        ] * 3:
            request = {"season": season, "page": page}
            content_type = self.rarely("text/csv; charset=utf-8", "TEXT/CSV", None)
            text = self.rarely(
                self.csv_text(("Player", "Pos", "ADP")), *_INVALID_PAYLOADS
            )
            rows.append(
                self.delivery(
                    payload=text, source="csv", content_type=content_type, **request
                )
            )
            players = {
                f"k{99 - i}": record
                for i, record in enumerate(self.records(*keyed_aliases))
            }
            players = self.rarely(players, {}, [], None, chance=0.4)
            body = {"overall": self.records(*keyed_aliases), "players": players}
            rows.append(
                self.response(body, source=self.rarely("keyed", "legacy"), **request)
            )
            for teams in (10, 12):
                groups = {
                    "z": self.records(*grouped_aliases),
                    "meta": {"deep": [{"name": "No"}]},
                }
                groups["a"] = [3, [{"name": "No"}], *self.records(*grouped_aliases)]
                body = self.rarely(groups, groups["a"], chance=0.3)
                rows.append(
                    self.response(body, source="grouped", teams=teams, **request)
                )
        return self.redelivered(rows)

    def adp_files(self) -> list[dict]:
        fields = ("full_name", "position", "adp")
        files = []
        for season in (*SEASONS, *SEASONS, 2030):
            records = self.records(*zip(fields))
            columns = {
                field: {
                    str(90 - i): r[field] for i, r in enumerate(records) if field in r
                }
                for field in reversed(fields)
            }
            file_contents = {
                "a.b.CSV": self.csv_text(fields),
                "rows.json": json.dumps(records),
                "columns.Json": json.dumps(columns),
                "lines.ndjson": "\r\n \n".join(map(json.dumps, records)),
                "ranks.csv.bak": self.csv_text(fields),
            }
            for name, text in file_contents.items():
                content = self.rarely(
                    self.spoilt(text), "\N{ZERO WIDTH NO-BREAK SPACE}" + text
                )
                files.append(
                    {
                        "file_id": next(self.seqs),
                        "season": season,
                        "file_name": name,
                        "content": content,
                    }
                )
        return files

    def projection(self, player: int) -> dict:
        def make_stat_group(*keys: str) -> object:
            stats = {key: self.number(self.random.randint(0, 6) * 2.5) for key in keys}
            return self.rarely(self.sparse(**stats), {}, "none", *_WRONG_TYPES)

        return self.sparse(
            playerID=self.rarely(str(player + 300), player + 300, "", *_WRONG_TYPES),
            longName=self.rarely(self.name(player), 7, None),
            pos=self.position(player),
            Passing=make_stat_group(
                "passYds", "passTD", "int", self.rarely("extra", "PASSYDS", chance=0.5)
            ),
            Rushing=make_stat_group(self.rarely("rushYds", "RushYDS"), "rushTD"),
            Receiving=make_stat_group("receptions", "recYds"),
            fumblesLost=self.number(0.5),
            fantasyPointsDefault=self.rarely(
                {"PPR": self.number(self.random.randint(0, 90) / 20)}, 3
            ),
        )

    def projection_payloads(self) -> list[dict]:
        rows = []
        pages = [
            (s, w, page) for s in SEASONS[2:] for w in WEEKS[1:] for page in (1, 2)
        ]
        for season, week, page in pages * 2:
            sampled_players = self.random.sample(PLAYERS, self.rarely(60, 0))
            players = {
                str(p): self.rarely(self.projection(p), None, 4, chance=0.005)
                for p in sampled_players
            }
            body = {
                "body": self.rarely(
                    {"playerProjections": players}, {"playerProjections": []}, ""
                )
            }
            rows.append(self.response(body, season=season, week=week, page=page))
        return self.redelivered(rows)

    def team_roster_payloads(self) -> list[dict]:
        rows = []
        for team in [*range(6)] * 5:
            roster = [
                self.sparse(
                    playerID=self.rarely(str(player + 300), player + 300, "", None),
                    sleeperBotID=self.rarely(self.host_id(player), player * 7, "", 1.5),
                    longName=self.name(player),
                    pos=self.position(player),
                )
                for player in (*PLAYERS[team::6], *self.random.sample(PLAYERS, 3), 5)
            ]
            body = {
                "body": self.rarely({"roster": [*roster, None]}, {}, {"roster": {}})
            }
            rows.append(self.response(body, team=f"C{team}"))
        return self.redelivered(rows)

    def league_payloads(self) -> list[dict]:
        lineups = (
            {"qb": 1, "rb": "2", "WR": 1, "k": 1},
            {"qb": 2, "te": 0, "lb": 1},
            {},
            None,
        )
        rows = []
        for index, league_id in [*enumerate(LEAGUES[:-1])] * 3:
            weights = self.sparse(
                pass_tds=self.number(self.random.choice((4, 6))),
                rush_yds=self.number(0.1),
                rec_rec=self.number(self.random.choice((0.5, 1, -1))),
                fumbles_lost=-2,
                Rush_Tds=6,
            )
            body = self.sparse(
                league_id=self.rarely(league_id, int(league_id), chance=0.4),
                season=self.rarely(
                    str(2022 + index % 3), 2022 + index % 3, "TBD", 24, chance=0.3
                ),
                total_rosters=self.rarely(self.random.choice((2, 8, "10")), None),
                previous_league_id=self.rarely(
                    LEAGUES[index - 1], league_id, "0", LEAGUES[0], None
                ),
                scoring_settings=self.rarely(
                    weights, {}, {"def_int": 2}, None, chance=0.2
                ),
                rostersettings=self.random.choice(lineups),
            )
            rows.append(self.response(body, league_id=league_id))
        return self.redelivered(rows)

    def league_user_payloads(self) -> list[dict]:
        def make_user(index: int) -> dict:
            mascot = {
                "kind": "gull",
                "gear": {"hat": {"brim": {"cm": index}}, "none": {}},
            }
            metadata = {
                "team_name": 'The "\\" 🏈',
                "mascot": self.rarely(mascot, "gull", None),
            }
            return self.sparse(
                user_id=self.rarely(
                    str(index), 9999999999999999990 + index, None, chance=0.3
                ),
                display_name=self.rarely(f"user{index}", 5),
                avatar=self.rarely("ab12", None),
                is_owner=self.rarely(index == 0, "true", 1),
                is_bot=False,
                metadata=self.rarely(metadata, None, [], {}),
            )

        return self.redelivered(
            [
                self.response(
                    [make_user(n % 4) for n in range(self.rarely(5, 0))],
                    league_id=league_id,
                )
                for league_id in LEAGUES * 2
            ]
        )

    def matchup_payloads(self) -> list[dict]:
        def make_team(index: int) -> dict:
            player_pool = PLAYERS[index * 12 : index * 12 + 14]
            player_ids = [
                self.rarely(str(p * 7), p * 7, "0", "XX", None)
                for p in self.random.choices(player_pool, k=12)
            ]
            return self.sparse(
                roster_id=self.rarely(index + 1, str(index + 1), 1, None),
                matchup_id=self.rarely(index // 2 + 1, 1, None, chance=0.05),
                points=self.number(self.random.randint(8, 12) * 10.1),
                custom_points=self.rarely(None, 101, "7.5"),
                starters=self.rarely([*player_ids[:6], "35"], None, [], "none"),
                players=self.rarely(player_ids, None, []),
                **self.rarely({}, {"ruling": {"by": "commissioner"}}),
            )

        requests = [
            (league_id, week)
            for league_id in (*LEAGUES, *LEAGUES[:1] * 4)
            for week in WEEKS
        ]
        return self.redelivered(
            [
                self.response(
                    [make_team(n) for n in range(self.rarely(6, 0))],
                    league_id=league_id,
                    week=week,
                )
                for league_id, week in requests * 2
            ]
        )


def land_mess(folder: Path) -> str:
    """Write the messy landing tables to ``folder``. The generated data is deterministic."""
    generator = _MessyDataGenerator()
    formats = {
        "rushers": {"rush_yds": 0.2, "Rush_Tds": 6.0, "fumbles_lost": -1.0},
        "it's all zero": {"rec_rec": 0.0},
        "defence": {"def_int": 2.0},
    }
    lineups = {"small": {"qb": 1, "RB": 0, "te": -1}, "odd": {"dst": 1, "wr": 100}}
    return land(
        folder,
        weekly_stats=generator.weekly_stats(),
        season_rosters=generator.season_rosters(),
        adp_payloads=generator.adp_payloads(),
        adp_files=generator.adp_files(),
        projection_payloads=generator.projection_payloads(),
        team_roster_payloads=generator.team_roster_payloads(),
        league_payloads=generator.league_payloads(),
        league_user_payloads=generator.league_user_payloads(),
        matchup_payloads=generator.matchup_payloads(),
        scoring_rules=[
            {"format_name": name, "stat": stat, "weight": weight}
            for name, rules in formats.items()
            for stat, weight in rules.items()
        ],
        roster_settings=[
            {"lineup_name": name, "slot": slot, "starters": starters}
            for name, slots in lineups.items()
            for slot, starters in slots.items()
        ],
    )
