"""The league host's feeds: league settings, league users and weekly matchups."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructField

from hashmark.functions import json_text
from hashmark.functions.sql import (
    decimal_number,
    map_from_entries_keep_last,
    bind_once,
    whole_number,
)
from hashmark.operators.picking import latest_per_key
from hashmark.rules import DEFAULT_STARTERS, DEFAULT_TEAMS, STATS
from hashmark.sources.open_fields import expand_undeclared_fields
from hashmark.sources.payloads import Feed, explode_numbered_entries, payload_if_sql

HOST = "sleeper"

# Maps each declared user column to its parser and JSON path.
USER_FIELDS = {
    "team_id": (json_text.identifier, ("user_id",)),
    "owner": (json_text.text, ("display_name",)),
    "avatar": (json_text.text, ("avatar",)),
    "is_owner": (json_text.flag, ("is_owner",)),
    "is_bot": (json_text.flag, ("is_bot",)),
    "metadata_team_name": (json_text.text, ("metadata", "team_name")),
    "metadata_mascot_kind": (json_text.text, ("metadata", "mascot", "kind")),
}

# Declared fields of a matchup entry: numeric fields with their parsers, and arrays of host IDs.
MATCHUP_NUMERIC_FIELDS = {
    "roster_id": whole_number,
    "matchup_id": whole_number,
    "points": decimal_number,
    "custom_points": decimal_number,
}
MATCHUP_ARRAY_FIELDS = ("starters", "players")


def _setting_sql(*keys: str) -> str:
    return json_text.get_field("doc", *keys)


def _lineup_sql() -> str:
    """Build SQL mapping uppercase position to starter count, falling back to the default lineup."""
    settings_sql = json_text.read("payload", "rostersettings map<string, variant>")
    slots_sql = f"map_entries({settings_sql}.rostersettings)"
    counts_sql = f"""transform({slots_sql}, slot ->
        named_struct('key', upper(slot.key), 'value', {json_text.as_int("slot.value")}))"""
    lineup_sql = map_from_entries_keep_last(
        f"filter({counts_sql}, slot -> slot.value IS NOT NULL)"
    )
    default_sql = ", ".join(
        f"'{position}', {count}" for position, count in DEFAULT_STARTERS.items()
    )
    return f"coalesce({lineup_sql}, map({default_sql}))"


def _league_sql() -> str:
    """Build SQL to parse a league; null if it lacks an ID, four-digit season or scoring settings."""
    league_id = json_text.identifier(_setting_sql("league_id"))
    season = f"string({_setting_sql('season')})"
    scoring = _setting_sql("scoring_settings")
    # Adding zero normalizes a weight of -0.0 to 0.0, so equal rule sets have one representation.
    weights = ", ".join(
        f"'{stat}', coalesce({json_text.number(_setting_sql('scoring_settings', stat))}, 0D) + 0D"
        for stat in STATS
    )
    league_sql = rf"""CASE
        WHEN {league_id} IS NOT NULL AND {season} RLIKE r'^[0-9]{{4}}\z'
            AND {json_text.is_object(scoring)}
        THEN named_struct(
            'league_id', {league_id},
            'season', smallint({season}),
            'host', '{HOST}',
            'scoring_json', string({scoring}),
            'rule_count', size({json_text.members(scoring)}),
            'weights', named_struct({weights}),
            'teams', coalesce({json_text.as_int(_setting_sql("total_rosters"))}, {DEFAULT_TEAMS}),
            'lineup', {_lineup_sql()},
            'previous_league_id', {json_text.identifier(_setting_sql("previous_league_id"))}
        ) END"""
    return bind_once("doc", json_text.parse("payload"), league_sql)


_OBJECT_LIST_PAYLOAD_SQL = payload_if_sql(json_text.is_object_array("payload"))
_PARSED_OBJECTS_SQL = json_text.read("content", "array<string>")

LEAGUE_FEED = Feed("league_payloads", ("league_id",), _league_sql())
USER_FEED = Feed("league_user_payloads", ("league_id",), _OBJECT_LIST_PAYLOAD_SQL)
MATCHUP_FEED = Feed("matchup_payloads", ("league_id", "week"), _OBJECT_LIST_PAYLOAD_SQL)


def current_leagues(accepted_df: DataFrame) -> DataFrame:
    """Return the latest accepted settings per league, keyed by the league ID in the payload."""
    return latest_per_key(accepted_df.select("content.*", "seq"), ["league_id"])


def explode_payload_objects(payloads_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode accepted user or matchup payloads into one JSON string ``entry`` per element."""
    return explode_numbered_entries(payloads_df, keep, _PARSED_OBJECTS_SQL)


def parse_league_teams(
    payloads_df: DataFrame, existing_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Parse accepted payloads into one row per user, with declared and undeclared fields."""
    declared_exprs = [
        f"{parse(json_text.get_field('person', *path))} AS {name}"
        for name, (parse, path) in USER_FIELDS.items()
    ]
    entries_df = explode_payload_objects(payloads_df, ["league_id"])
    parsed_df = entries_df.withColumn("person", expr(json_text.parse("entry")))
    users_df = parsed_df.selectExpr("* EXCEPT (person)", *declared_exprs)
    return expand_undeclared_fields(
        users_df, {".".join(path) for _, path in USER_FIELDS.values()}, existing_fields
    )


def attach_season(
    payloads_df: DataFrame, leagues_df: DataFrame, weeks: Collection[int]
) -> DataFrame:
    """Add the league's ``season``, null if unknown, to matchup payloads for the given weeks.

    Leagues are exploded by week so that the much larger payloads, already partitioned by league
    and week, avoid another shuffle. The merge hint is needed because the planner's size estimate
    ignores the explode, so it would otherwise broadcast millions of rows.
    """
    week_col = explode(
        lit(sorted(set(weeks))).cast(f"array<{dict(payloads_df.dtypes)['week']}>")
    )
    seasons_df = leagues_df.select("league_id", "season", week_col.alias("week"))
    return payloads_df.join(seasons_df.hint("merge"), ["league_id", "week"], "left")


def _typed_teams_sql(lists: Sequence[str]) -> str:
    """Build SQL to parse matchups as structs. This is the largest feed, and variants are slower."""
    field_defs = [f"{name} string" for name in MATCHUP_NUMERIC_FIELDS]
    field_defs += [f"{name} array<string>" for name in lists]
    return json_text.read("content", f"array<struct<{', '.join(field_defs)}>>")


def _team_columns(team: str, lists: Sequence[str]) -> list[str]:
    numeric_exprs = [
        f"{parse(f'{team}.{name}')} AS {name}"
        for name, parse in MATCHUP_NUMERIC_FIELDS.items()
    ]
    return [*numeric_exprs, *[f"{team}.{name}" for name in lists]]


def parse_matchup_teams(
    payloads_df: DataFrame,
    keep: Sequence[str] = ("league_id", "season", "week"),
    lists: Sequence[str] = MATCHUP_ARRAY_FIELDS,
) -> DataFrame:
    """Parse accepted matchups into one row per team, with its score and the requested ID arrays."""
    teams_df = explode_numbered_entries(payloads_df, keep, _typed_teams_sql(lists))
    return teams_df.selectExpr(*keep, "entry_no", *_team_columns("entry", lists))


def parse_matchup_teams_all_fields(
    payloads_df: DataFrame, existing_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Parse matchups like ``parse_matchup_teams``, adding a column for each undeclared field."""
    keep_cols = ["league_id", "season", "week"]
    typed_and_raw_sql = f"zip_with({_typed_teams_sql(MATCHUP_ARRAY_FIELDS)}, {_PARSED_OBJECTS_SQL}, (t, w) -> (t, w))"
    teams_df = explode_numbered_entries(
        payloads_df, keep_cols, typed_and_raw_sql
    ).selectExpr(
        *keep_cols,
        "entry_no",
        *_team_columns("entry.t", MATCHUP_ARRAY_FIELDS),
        "entry.w AS entry",
    )
    return expand_undeclared_fields(
        teams_df, {*MATCHUP_NUMERIC_FIELDS, *MATCHUP_ARRAY_FIELDS}, existing_fields
    )
