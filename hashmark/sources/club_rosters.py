"""Club rosters from the projection feed, the only mapping between its IDs and the league host's."""

from pyspark.sql import DataFrame

from hashmark.functions import json_text
from hashmark.functions.sql import bind_once
from hashmark.operators.picking import first_per_key
from hashmark.sources.payloads import Feed, explode_numbered_entries


def _roster_entries_sql() -> str:
    """Build SQL to parse roster entries from a JSON object payload; empty if it has no roster."""
    feed_id, host_id, name, position = (
        json_text.get_field("player", key)
        for key in ("playerID", "sleeperBotID", "longName", "pos")
    )
    roster_sql = json_text.array_elements(json_text.get_field("doc", "body", "roster"))
    entries_sql = f"""transform(coalesce({roster_sql}, array()), player -> named_struct(
        'player_id', {json_text.identifier(feed_id)},
        'sleeper_id', {json_text.identifier(host_id)},
        'full_name', {json_text.text(name)},
        'pos', {json_text.text(position)}
    ))"""
    is_object = json_text.is_object("doc")
    return bind_once(
        "doc",
        json_text.parse("payload"),
        f"CASE WHEN {is_object} THEN {entries_sql} END",
    )


CLUB_ROSTER_FEED = Feed(
    table="team_roster_payloads", request=("team",), content=_roster_entries_sql()
)


def club_listings(accepted_df: DataFrame) -> DataFrame:
    """Explode accepted snapshots into one row per roster entry, converting empty IDs to null."""
    return explode_numbered_entries(accepted_df, ["seq", "team"]).selectExpr(
        "seq",
        "entry_no",
        "nullif(entry.player_id, '') AS player_id",
        "nullif(entry.sleeper_id, '') AS sleeper_id",
        "entry.full_name",
        "entry.pos",
        "team",
    )


def player_directory(listings_df: DataFrame) -> DataFrame:
    """Deduplicate by feed ID, keeping all values from each player's earliest roster entry."""
    valid_df = listings_df.filter("player_id IS NOT NULL")
    earliest_df = first_per_key(valid_df, ["player_id"], ["seq", "entry_no"])
    return earliest_df.selectExpr("* EXCEPT (seq, entry_no)", "player_id AS tank_id")


def sightings(listings_df: DataFrame) -> DataFrame:
    """Return each player's team and position per snapshot, taken from their first entry in it."""
    valid_df = listings_df.filter("player_id IS NOT NULL").drop(
        "sleeper_id", "full_name"
    )
    return first_per_key(valid_df, ["player_id", "seq"], ["entry_no"]).drop("entry_no")
