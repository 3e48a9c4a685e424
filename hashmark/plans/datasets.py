"""Shared query inputs, derived lazily from a landing directory."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.points import round_float_noise
from hashmark.operators import (
    identity,
    market,
    matchups,
    outlook,
    scoring,
    trends,
    valuation,
)
from hashmark.operators.shaping import filter_by_values
from hashmark.rules import REGULAR_WEEKS, STATS
from hashmark.scratch import materialize
from hashmark.sources import adp_feeds, club_rosters, leagues, projections, stats
from hashmark.sources.landing import Landing
from hashmark.sources.payloads import Feed
from hashmark.sources.store import Store

WEEKLY_COLUMNS = ("seq", "player_id", "season", "week", *STATS)


class Datasets:
    """Per-query datasets from a landing directory. Those read repeatedly are checkpointed."""

    def __init__(self, spark: SparkSession, landing_dir: str):
        self.landing = Landing(spark, landing_dir)

    @cached_property
    def store(self) -> Store:
        """A scratch store scoped to this query."""
        return Store.scratch(self.landing.spark)

    def screened(self, feed: Feed, **filters: Collection | None) -> DataFrame:
        """Validate payloads matching ``filters``, returning their content or rejection reason."""
        return feed.screen(self.landing.documents(feed.table, **filters))

    def accepted(self, feed: Feed) -> DataFrame:
        return feed.accepted(self.screened(feed))

    def newest(self, feed: Feed, **filters: Collection | None) -> DataFrame:
        return feed.newest(self.screened(feed, **filters))

    @cached_property
    def listings(self) -> DataFrame:
        return self.landing.rosters()

    @cached_property
    def crosswalk(self) -> DataFrame:
        return identity.build_crosswalk(self.listings)

    @cached_property
    def raw_stats(self) -> DataFrame:
        return self.landing.stats()

    @cached_property
    def stat_ids(self) -> DataFrame:
        """The season and raw GSIS ID of each regular-season stat line."""
        return filter_by_values(self.raw_stats, week=REGULAR_WEEKS).select(
            "season", "gsis_id"
        )

    def lines_with(self, *extra_cols: str) -> DataFrame:
        """Return the latest regular-season box scores with unrounded points and extra raw columns.

        Scoring runs before the shuffle, so queries that only need points avoid shuffling the stats.
        """
        versions_df = stats.get_line_versions(self.raw_stats, keep=extra_cols)
        return stats.get_latest_versions(
            scoring.score_weekly(versions_df, rounded=False)
        )

    def positioned_lines(self, *extra_cols: str) -> DataFrame:
        """Add host ID and position to ``lines_with`` and round off float noise in the points."""
        lines_df = self.lines_with(*extra_cols).withColumn(
            "fantasy_pts", round_float_noise("fantasy_pts")
        )
        return identity.attach_host_ids(lines_df, self.crosswalk, with_position=True)

    @cached_property
    def scored(self) -> DataFrame:
        """The latest regular-season box scores, keyed by host ID, with half-PPR points."""
        mapped_df = identity.attach_host_ids(self.lines_with(), self.crosswalk)
        return mapped_df.select(
            *WEEKLY_COLUMNS, round_float_noise("fantasy_pts").alias("fantasy_pts")
        )

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly stats equivalent to the stored ``actual_weekly`` table."""
        return self.scored.drop("fantasy_pts")

    @cached_property
    def season_lines(self) -> DataFrame:
        """Stats and points by host ID, summed per season before the crosswalk join."""
        totals_df = stats.season_lines(self.lines_with(), [*STATS, "fantasy_pts"])
        return identity.attach_host_ids(totals_df, self.crosswalk)

    def positioned(self, df: DataFrame) -> DataFrame:
        """Add each player's position by joining on season and host ID."""
        return identity.attach_position(df, self.crosswalk)

    @cached_property
    def totals(self) -> DataFrame:
        return scoring.season_totals(self.season_lines)

    @cached_property
    def players(self) -> DataFrame:
        """Season totals with positions."""
        return materialize(self.positioned(self.totals))

    @cached_property
    def stat_sums(self) -> DataFrame:
        """Season stat sums with positions."""
        return materialize(self.positioned(scoring.sum_season_stats(self.season_lines)))

    @cached_property
    def season_values(self) -> DataFrame:
        return valuation.value_over_replacement(self.players, valuation.SEASON_TOTALS)

    @cached_property
    def weekly_values(self) -> DataFrame:
        points_df = materialize(
            scoring.sum_weekly_points(self.positioned_lines(), keep=["position"])
        )
        return valuation.value_over_replacement(points_df, valuation.WEEKLY_ACTUALS)

    @cached_property
    def games_against_clubs(self) -> DataFrame:
        return trends.games_against_clubs(self.positioned_lines("opponent_team"))

    @cached_property
    def market_entries(self) -> DataFrame:
        """ADP entries from the latest valid snapshot of each market."""
        return adp_feeds.market_entries(self.newest(adp_feeds.ADP_FEED))

    @cached_property
    def adp(self) -> DataFrame:
        return market.match_players(self.market_entries, self.crosswalk)

    @cached_property
    def drafted(self) -> DataFrame:
        return market.drafted_values(self.season_values, self.adp)

    @cached_property
    def club_listings(self) -> DataFrame:
        return club_rosters.club_listings(self.accepted(club_rosters.CLUB_ROSTER_FEED))

    @cached_property
    def directory(self) -> DataFrame:
        return club_rosters.player_directory(self.club_listings)

    @cached_property
    def projected_stats(self) -> DataFrame:
        """The latest projections, keyed by the feed's IDs, with the nine stats as columns."""
        entries_df = projections.parse_projection_entries(
            self.newest(projections.PROJECTION_FEED)
        )
        return projections.expand_stat_columns(entries_df)

    @cached_property
    def projected(self) -> DataFrame:
        """Projections scored with the default rules, keyed by host ID."""
        return outlook.resolve_host_projections(
            outlook.score_projections(self.projected_stats), self.directory
        )

    @cached_property
    def projected_lines(self) -> DataFrame:
        """Projected stats keyed by host ID, ready to score with any league's rules."""
        unscored_df = self.projected_stats.drop("fantasy_pts", "full_name")
        return outlook.resolve_host_projections(unscored_df, self.directory)

    @cached_property
    def projected_and_actual(self) -> DataFrame:
        return outlook.compare_to_actuals(
            self.projected, scoring.sum_weekly_points(self.scored)
        )

    @cached_property
    def leagues(self) -> DataFrame:
        return materialize(leagues.current_leagues(self.accepted(leagues.LEAGUE_FEED)))

    @cached_property
    def matchup_payloads(self) -> DataFrame:
        """The latest valid matchup payload per known league and regular-season week."""
        latest_df = self.newest(leagues.MATCHUP_FEED, week=REGULAR_WEEKS)
        return leagues.attach_season(latest_df, self.leagues, REGULAR_WEEKS).filter(
            "season IS NOT NULL"
        )

    @cached_property
    def rosters(self) -> DataFrame:
        """Each team's roster for each regular-season week."""
        return leagues.parse_matchup_teams(self.matchup_payloads)

    @cached_property
    def games(self) -> DataFrame:
        return matchups.games(
            leagues.parse_matchup_teams(self.matchup_payloads, lists=[])
        )
