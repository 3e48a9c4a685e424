"""The projection feed: paginated projected stats and points per player and week."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.functions import json_text
from hashmark.functions.sql import decimal_number
from hashmark.sources.payloads import Feed, explode_numbered_entries, payload_if_sql

# Maps each of the feed's stat groups to the prefix used when flattening its stats.
STAT_GROUPS = {"Passing": "pass_", "Rushing": "rush_", "Receiving": "rec_"}

# Source group and key for each scored stat except fumbles, which are not nested in a group.
PROJECTED_STATS = {
    "pass_yds": ("Passing", "passYds"),
    "pass_tds": ("Passing", "passTD"),
    "pass_ints": ("Passing", "int"),
    "rush_yds": ("Rushing", "rushYds"),
    "rush_tds": ("Rushing", "rushTD"),
    "rec_rec": ("Receiving", "receptions"),
    "rec_yds": ("Receiving", "recYds"),
    "rec_tds": ("Receiving", "recTD"),
}

_FUMBLES_SQL = f"coalesce({decimal_number('stats.fumblesLost')}, 0D)"
_PLAYERS_PATH = ("body", "playerProjections")

PROJECTION_FEED = Feed(
    table="projection_payloads",
    request=("season", "week", "page"),
    content=payload_if_sql(json_text.has_object_at("payload", *_PLAYERS_PATH)),
)

# Numbers are read as strings because the feed sends them both quoted and unquoted.
_PLAYER_TYPE = (
    "struct<playerID variant, longName variant, pos variant, fumblesLost string, "
    "fantasyPointsDefault struct<PPR string>, "
    + ", ".join(f"{group} map<string, string>" for group in STAT_GROUPS)
    + ">"
)


def _players_sql(page: str) -> str:
    """Build SQL to parse a page's players in document order, skipping non-object values.

    A non-object value fails the typed parse of the whole page, triggering a per-player fallback.
    """

    def parse_as(value_type: str) -> str:
        schema = "{} struct<{} map<string, {}>>".format(*_PLAYERS_PATH, value_type)
        return f"map_values({json_text.read(page, schema)}.{'.'.join(_PLAYERS_PATH)})"

    player_sql = f"if({json_text.is_object('value')}, {json_text.read('text', _PLAYER_TYPE)}, NULL)"
    fallback_sql = f"zip_with({parse_as('string')}, {parse_as('variant')}, (text, value) -> {player_sql})"
    return f"array_compact(coalesce({parse_as(_PLAYER_TYPE)}, {fallback_sql}))"


def parse_projection_entries(
    pages_df: DataFrame, keep_cols: Sequence[str] = PROJECTION_FEED.request
) -> DataFrame:
    """Parse accepted pages into one row per player, identified by the feed's player ID.

    ``fantasy_pts`` is the feed's full-PPR projection and ``stats`` holds the raw stat groups.
    """
    stat_fields_sql = ", ".join(
        f"entry.{name} AS {name}" for name in (*STAT_GROUPS, "fumblesLost")
    )
    return explode_numbered_entries(
        pages_df, keep_cols, _players_sql("content")
    ).selectExpr(
        *keep_cols,
        "entry_no",
        f"{json_text.identifier('entry.playerID')} AS player_id",
        f"upper({json_text.text('entry.pos')}) AS position",
        f"coalesce({decimal_number('entry.fantasyPointsDefault.PPR')}, 0D) AS fantasy_pts",
        f"{json_text.text('entry.longName')} AS full_name",
        f"struct({stat_fields_sql}) AS stats",
    )


def explode_projected_stats(validated_df: DataFrame) -> DataFrame:
    """Explode all accepted payloads into one row per entry and stat, including undeclared stats.

    Each stat name is the group prefix plus the lowercased key. If two keys map to the same
    name, the last one is kept.
    """
    entries_df = parse_projection_entries(
        PROJECTION_FEED.snapshots(validated_df), ["seq", "season", "week"]
    )
    map_args = [f"'{prefix}', stats.{group}" for group, prefix in STAT_GROUPS.items()]
    map_args.append(f"'', map('fumbles_lost', string({_FUMBLES_SQL}))")
    return (
        entries_df.selectExpr(
            "*", f"explode(map({', '.join(map_args)})) AS (prefix, members)"
        )
        .filter("members IS NOT NULL")
        .selectExpr(
            "*",
            "reverse(transform(map_keys(members), key -> lower(key))) AS last_first",
        )
        .selectExpr("*", "posexplode(members) AS (place, key, text)")
        .filter("array_position(last_first, lower(key)) = size(last_first) - place")
        .selectExpr(
            "seq",
            "entry_no",
            "concat(prefix, lower(key)) AS stat",
            "season",
            "week",
            "player_id",
            f"{decimal_number('text')} AS value",
        )
    )


def expand_stat_columns(entries_df: DataFrame) -> DataFrame:
    """Flatten ``stats`` into the nine scored stat columns, named to match actual box scores."""
    stat_exprs = []
    for stat, (group, key) in PROJECTED_STATS.items():
        matches_sql = (
            f"map_filter(stats.{group}, (key, text) -> lower(key) = '{key.lower()}')"
        )
        stat_exprs.append(f"try_element_at(map_values({matches_sql}), -1) AS {stat}")
    flattened_df = entries_df.selectExpr(
        "* EXCEPT (stats)", *stat_exprs, f"{_FUMBLES_SQL} AS fumbles_lost"
    )
    return flattened_df.withColumns(
        {stat: expr(decimal_number(stat)) for stat in PROJECTED_STATS}
    )
