"""Queries that ingest leagues and report their rules, results and lineage."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import ingest, sync
from hashmark.operators import history, league_values, matchups
from hashmark.operators.shaping import union_all
from hashmark.plans.datasets import Datasets
from hashmark.sources.open_fields import describe_undeclared_fields
from hashmark.sources.tables import ROSTER_WEEKLY, TEAM


def ingest_leagues(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest and return each league with its season and scoring settings."""
    data = Datasets(spark, landing_dir)
    leagues_df = ingest.ingest_leagues(data.landing, data.store)
    return leagues_df.select(
        "league_id", "season", "host", "scoring_json", "rule_count", "seq"
    )


def ingest_league_teams(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest league users with all fields and return the columns declared in the schema."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_league_teams(data.landing, data.store).select(*TEAM.types)


def ingest_rosters_weekly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest weekly rosters with all fields and return the columns declared in the schema."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_rosters_weekly(data.landing, data.store).select(
        *ROSTER_WEEKLY.types
    )


def league_extra_fields(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest users and matchups, then profile the stored undeclared fields per league."""
    data = Datasets(spark, landing_dir)
    profile_dfs = []
    loaders = {
        TEAM: ingest.ingest_league_teams,
        ROSTER_WEEKLY: ingest.ingest_rosters_weekly,
    }
    for table, loader in loaders.items():
        stored_df = loader(data.landing, data.store)
        fields_df = describe_undeclared_fields(
            stored_df, data.store.extra_columns(table), "league_id"
        )
        profile_dfs.append(fields_df.selectExpr(f"'{table.name}' AS table_name", "*"))
    return union_all(profile_dfs)


def league_sync(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Sync leagues, teams, rosters and stats, and return counts per stored partition."""
    data = Datasets(spark, landing_dir)
    return sync.sync_leagues(data.landing, data.store)


def league_rule_sets(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the leagues using each distinct set of scoring rules per season."""
    return league_values.count_rule_set_usage(Datasets(spark, landing_dir).leagues)


def league_draft_boards(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build a draft board for each league using its scoring rules, lineup and size."""
    data = Datasets(spark, landing_dir)
    return league_values.league_draft_boards(data.leagues, data.stat_sums)


def league_auction_values(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute auction values per league for players above replacement level."""
    data = Datasets(spark, landing_dir)
    return league_values.compute_auction_values(data.leagues, data.stat_sums)


def league_standings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute league standings, with an all-play count to measure schedule luck."""
    return matchups.compute_standings(Datasets(spark, landing_dir).games)


def league_lineage(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Trace each league through its renewals back to the original league."""
    return history.league_lineage(Datasets(spark, landing_dir).leagues)
