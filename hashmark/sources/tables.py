"""Definitions of the tables that jobs write to a store."""

from hashmark.rules import STATS
from hashmark.sources.store import Table

_SEASON = ("season",)
_WEEK = ("season", "week")
_MARKET = ("season", "source")
_STAT_COLUMNS = ", ".join(f"{stat} double" for stat in STATS)

# Ingested from the feeds.

ACTUAL_WEEKLY = Table(
    "actual_weekly",
    f"seq bigint, player_id string, season smallint, week tinyint, {_STAT_COLUMNS}, "
    "gsis_id string, line_id string",
    _WEEK,
)
ADP = Table(
    "adp",
    "season smallint, source string, teams int, player_id string, position string, adp double",
    _MARKET,
)
PROJECTION_WEEKLY = Table(
    "projection_weekly",
    "season smallint, week tinyint, page bigint, entry_no int, player_id string, "
    "position string, fantasy_pts double, full_name string",
    _WEEK,
)
PLAYER_DIRECTORY = Table(
    "player_directory",
    "player_id string, sleeper_id string, full_name string, pos string, team string, "
    "tank_id string",
)
LEAGUE = Table(
    "league",
    "league_id string, season smallint, host string, scoring_json string, rule_count int, "
    f"seq bigint, weights struct<{_STAT_COLUMNS}>, teams int, lineup map<string, int>, "
    "previous_league_id string",
    _SEASON,
    cluster_by="league_id",
)
TEAM = Table(
    "team",
    "league_id string, entry_no int, team_id string, owner string, avatar string, "
    "is_owner boolean, is_bot boolean, metadata_team_name string, metadata_mascot_kind string",
    extensible=True,
    cluster_by="league_id",
)
ROSTER_WEEKLY = Table(
    "roster_weekly",
    "league_id string, season smallint, week tinyint, entry_no int, roster_id int, "
    "matchup_id int, points double, custom_points double, starters array<string>, "
    "players array<string>",
    _WEEK,
    extensible=True,
    cluster_by="league_id",
)
QUARANTINE = Table(
    "quarantine",
    "feed string, seq bigint, landed_at timestamp_ntz, request map<string, string>, "
    "payload string, reason string",
    ("feed",),
)
UNPLACED_MATCHUPS = Table(
    "unplaced_matchups",
    "league_id string, week tinyint, seq bigint, payload string, reason string",
)

# Derived from other stored tables.

TOTALS = Table(
    "totals", "season smallint, player_id string, fantasy_pts_season float", _SEASON
)
VOR = Table(
    "vor",
    "season smallint, player_id string, position string, fantasy_pts_season float, "
    "replacement_pts double, vor double, tier int",
    _SEASON,
)
PLAYER_SIGHTINGS = Table(
    "player_sightings",
    "player_id string, seq bigint, team string, pos string",
    cluster_by="player_id",
)
TEAM_HISTORY = Table(
    "player_team_history",
    "player_id string, version_no int, team string, pos string, from_seq bigint, to_seq bigint, "
    "sightings int",
    cluster_by="player_id",
)

# Maintained by the streaming jobs.

SCORED_WEEKLY = Table(
    "scored_weekly",
    "seq bigint, gsis_id string, season smallint, week tinyint, player_id string, "
    "fantasy_pts double, line_id string",
    _WEEK,
    cluster_by="line_id",
)
LEADERBOARD_LINES = SCORED_WEEKLY.renamed("season_leaderboard_lines")
COMPARED_LINES = SCORED_WEEKLY.renamed("projection_vs_actual_lines")
LEADERBOARD = Table(
    "season_leaderboard",
    "season smallint, player_id string, position string, games int, fantasy_pts_season float, "
    "position_rank bigint",
    _SEASON,
    cluster_by="player_id",
)
_PAGE_COLUMNS = "season smallint, week tinyint, page bigint, seq bigint"
_ENTRY_COLUMNS = "entry_no int, player_id string, position string"
BOARD_PAGES = Table(
    "weekly_board_pages",
    f"{_PAGE_COLUMNS}, entries array<struct<{_ENTRY_COLUMNS}, fantasy_pts double, full_name string>>",
    _WEEK,
)
COMPARED_PAGES = Table(
    "projection_vs_actual_pages",
    f"{_PAGE_COLUMNS}, player_ids array<string>",
    _WEEK,
    cluster_by="page",
)
COMPARED_ENTRIES = Table(
    "projection_vs_actual_entries",
    f"{_PAGE_COLUMNS}, {_ENTRY_COLUMNS}, projected_pts double",
    _WEEK,
    cluster_by="player_id",
)
WEEKLY_BOARD = Table(
    "weekly_board",
    "season smallint, week tinyint, board_rank int, player_id string, full_name string, "
    "position string, pts double, vor_f double, tier int",
    _WEEK,
)
PROJECTION_VS_ACTUAL = Table(
    "projection_vs_actual",
    "season smallint, week tinyint, player_id string, position string, projected_pts double, "
    "actual_pts double, surprise double",
    _WEEK,
    cluster_by="player_id",
)
MATCHUP_UPDATES = Table(
    "matchup_updates",
    "league_id string, week tinyint, matchup_id int, seq bigint, leader int, high_score double, "
    "low_score double",
    ("week",),
    cluster_by="league_id",
)
SCOREBOARD = Table(
    "scoreboard",
    "league_id string, week tinyint, matchup_id int, updates bigint, last_seq bigint, leader int, "
    "high_score double, low_score double, lead_changes bigint",
    ("week",),
    cluster_by="league_id",
)
ADP_QUOTES = Table(
    "adp_quotes",
    "season smallint, source string, teams int, full_name string, seq bigint, adp double",
    _MARKET,
    cluster_by="full_name",
)
ADP_ALERTS = Table(
    "adp_alerts",
    "season smallint, source string, teams int, full_name string, seq bigint, "
    "previous_adp double, adp double, shift double",
    _MARKET,
    cluster_by="full_name",
)
FEED_RECEIPTS = Table(
    "feed_health_receipts",
    "feed string, day date, seq bigint, failed boolean, count bigint, batch_no bigint, year int",
    ("year",),
    cluster_by="day",
)
FEED_HEALTH = Table(
    "feed_health",
    "feed string, day date, deliveries bigint, payloads bigint, rejected bigint, "
    "last_seq bigint, alarm boolean",
    cluster_by="day",
)
