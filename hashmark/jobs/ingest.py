"""Jobs that ingest landed feeds into stored tables.

Rejected payloads are written to the quarantine table. With ``strict``, a job instead raises
``RejectedInputError`` before writing anything.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from hashmark.jobs.quarantine import validate_payloads, quarantine_rejects
from hashmark.operators.identity import attach_host_ids, build_crosswalk
from hashmark.operators.market import MARKET_KEYS, match_players
from hashmark.operators.scoring import score_weekly
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import DEFAULT_TEAMS, resolve_weeks
from hashmark.sources import leagues, tables
from hashmark.sources.adp_feeds import (
    ADP_FEED,
    DEFAULT_SOURCE,
    filter_by_market,
    market_entries,
)
from hashmark.sources.club_rosters import (
    CLUB_ROSTER_FEED,
    club_listings,
    player_directory,
)
from hashmark.sources.landing import Landing
from hashmark.sources.projections import (
    PROJECTION_FEED,
    parse_projection_entries,
    expand_stat_columns,
)
from hashmark.sources.stats import get_latest_lines
from hashmark.sources.store import Store


def load_crosswalk(
    landing: Landing, seasons: Collection[int] | None = None
) -> DataFrame:
    """Map stats ids to host ids, names and positions using the landed rosters."""
    return build_crosswalk(landing.rosters(seasons))


def ingest_weekly_stats(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    weeks: Collection[int] | None = None,
) -> DataFrame:
    """Ingest the latest version of each box score, with canonical stat names and host ids."""
    weeks = resolve_weeks(weeks)
    stats_df = get_latest_lines(landing.stats(seasons), weeks)
    store.write(
        tables.ACTUAL_WEEKLY,
        attach_host_ids(stats_df, load_crosswalk(landing, seasons)),
    )
    return store.read(tables.ACTUAL_WEEKLY, season=seasons, week=weeks)


def ingest_adp(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    source: str | None = DEFAULT_SOURCE,
    teams: int | None = DEFAULT_TEAMS,
    strict: bool = False,
) -> DataFrame:
    """Ingest the latest ADP for one source and league size, keyed by host id.

    Pass None for ``source`` or ``teams`` to load all sources or league sizes. Markets that are not
    loaded are left unchanged, including other league sizes from the same source.
    """
    raw_df = filter_by_market(
        landing.documents(ADP_FEED.table, season=seasons), source, teams
    )
    valid_df = validate_payloads(store, ADP_FEED, raw_df, strict=strict)
    adp_df = match_players(market_entries(valid_df), load_crosswalk(landing, seasons))
    store.replace(
        tables.ADP, adp_df.select(*tables.ADP.types), keys=valid_df.select(*MARKET_KEYS)
    )
    return filter_by_market(store.read(tables.ADP, season=seasons), source, teams)


def read_adp_snapshots(
    landing: Landing, store: Store, source: str = DEFAULT_SOURCE, strict: bool = False
) -> DataFrame:
    """List the entries in every snapshot of one ADP feed, writing only rejected payloads."""
    raw_df = filter_by_market(landing.documents(ADP_FEED.table), source, teams=None)
    valid_df = validate_payloads(
        store, ADP_FEED, raw_df, superseded=True, strict=strict
    )
    return market_entries(valid_df).select(
        "seq", "entry_no", "season", "teams", "page", "full_name", "position", "adp"
    )


def ingest_projections(
    landing: Landing,
    store: Store,
    seasons: Collection[int] | None = None,
    weeks: Collection[int] | None = None,
    rules: Mapping[str, float] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest each player's projected points from the latest valid version of each page.

    Uses the feed's full-PPR points by default. If ``rules`` is given, rescores the projected stats.
    """
    raw_df = landing.documents(PROJECTION_FEED.table, season=seasons, week=weeks)
    valid_df = validate_payloads(store, PROJECTION_FEED, raw_df, strict=strict)
    entries_df = parse_projection_entries(valid_df)
    if rules is not None:
        entries_df = score_weekly(expand_stat_columns(entries_df), rules)
    table = tables.PROJECTION_WEEKLY
    store.rewrite(
        table, entries_df.selectExpr(*table.types), store.partitions_of(table, valid_df)
    )
    return store.read(table, season=seasons, week=weeks)


def ingest_player_directory(
    landing: Landing, store: Store, strict: bool = False
) -> DataFrame:
    """Ingest the projection feed's player directory, with host id, name and club."""
    raw_df = landing.documents(CLUB_ROSTER_FEED.table)
    valid_df = validate_payloads(
        store, CLUB_ROSTER_FEED, raw_df, superseded=True, strict=strict
    )
    store.write(tables.PLAYER_DIRECTORY, player_directory(club_listings(valid_df)))
    return store.read(tables.PLAYER_DIRECTORY)


def ingest_leagues(
    landing: Landing,
    store: Store,
    league_ids: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert each loaded league's season and settings, leaving other leagues unchanged."""
    raw_df = landing.documents(leagues.LEAGUE_FEED.table, league_id=league_ids)
    valid_df = validate_payloads(
        store, leagues.LEAGUE_FEED, raw_df, superseded=True, strict=strict
    )
    leagues_df = filter_by_values(
        leagues.current_leagues(valid_df), league_id=league_ids
    )
    store.replace(tables.LEAGUE, leagues_df, keys=leagues_df.select("league_id"))
    return store.read(tables.LEAGUE, league_id=league_ids)


def ingest_league_teams(
    landing: Landing,
    store: Store,
    league_ids: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest each loaded league's users with all their fields, leaving other leagues unchanged."""
    raw_df = landing.documents(leagues.USER_FEED.table, league_id=league_ids)
    valid_df = validate_payloads(store, leagues.USER_FEED, raw_df, strict=strict)
    store.recover(tables.TEAM)
    teams_df = leagues.parse_league_teams(valid_df, store.extra_columns(tables.TEAM))
    store.replace(tables.TEAM, teams_df, keys=valid_df.select("league_id"))
    return store.read_in_full(tables.TEAM, league_id=league_ids)


def ingest_rosters_weekly(
    landing: Landing,
    store: Store,
    league_ids: Collection[str] | None = None,
    weeks: Collection[int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest each team's weekly score, starters and roster for its league's season.

    Payloads from leagues with an unknown season are held in ``unplaced_matchups`` until a later run
    resolves the league. League-weeks that are not loaded are left unchanged.
    """
    weeks = resolve_weeks(weeks)
    feed = leagues.MATCHUP_FEED
    league_feed = leagues.LEAGUE_FEED
    raw_df = landing.documents(feed.table, league_id=league_ids, week=weeks)
    settings_df = league_feed.screen(
        landing.documents(league_feed.table, league_id=league_ids)
    )
    leagues_df = leagues.current_leagues(league_feed.accepted(settings_df))
    screened_df = leagues.attach_season(
        feed.worth_keeping(feed.screen(raw_df)), leagues_df, weeks
    )
    valid_df = quarantine_rejects(store, feed, screened_df, strict=strict)
    matched_df = valid_df.filter("season IS NOT NULL")

    unmatched_df = valid_df.filter("season IS NULL").selectExpr(
        "league_id", "week", "seq", "content AS payload", "'unknown_season' AS reason"
    )
    store.replace(
        tables.UNPLACED_MATCHUPS, unmatched_df, keys=valid_df.select(*feed.request)
    )
    store.recover(tables.ROSTER_WEEKLY)
    rosters_df = leagues.parse_matchup_teams_all_fields(
        matched_df, store.extra_columns(tables.ROSTER_WEEKLY)
    )
    store.replace(
        tables.ROSTER_WEEKLY, rosters_df, keys=matched_df.select(*feed.request)
    )
    return store.read_in_full(tables.ROSTER_WEEKLY, league_id=league_ids, week=weeks)
