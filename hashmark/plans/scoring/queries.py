"""Queries that ingest box scores, score them and aggregate them by season."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import ingest
from hashmark.jobs.seasons import store_season_totals
from hashmark.operators import quality, scoring
from hashmark.plans.datasets import WEEKLY_COLUMNS, Datasets
from hashmark.sources.stats import canonical_lines

# Rules for quarterback contests. The box scores have no two-point conversions, so those score 0.
PASSER_RULES = {"pass_yds": 0.04, "pass_tds": 4, "rush_yds": 0.1, "two_pt": 2}

POINT_REDUCERS = {
    "games": "size",
    "distinct_pts": "nunique",
    "mean_pts": "mean",
    "min_pts": "min",
    "max_pts": "max",
    "median_pts": "median",
    "std_pts": "std",
    "var_pts": "var",
    "prod_pts": "prod",
    "first_pts": "first",
    "last_pts": "last",
}

STAT_LINE_REDUCERS = {
    "fantasy_pts": "mean",
    "rush_yds": "sum",
    "pass_yds": "mean",
    "rec_yds": "max",
    "rec_rec": "median",
    "rec_tds": "last",
}


def ingest_weekly_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest and return the latest regular-season box scores, keyed by host ID."""
    data = Datasets(spark, landing_dir)
    return ingest.ingest_weekly_stats(data.landing, data.store).select(*WEEKLY_COLUMNS)


def score_weekly(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each box score with its half-PPR points."""
    return Datasets(spark, landing_dir).scored


def score_compact(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Apply the passer scoring rules to each box score and drop the scored stat columns."""
    weekly_df = Datasets(spark, landing_dir).weekly
    return scoring.score_weekly(weekly_df, PASSER_RULES, drop_stats=True)


def season_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Ingest box scores, then store and return each player's half-PPR points per season."""
    data = Datasets(spark, landing_dir)
    ingest.ingest_weekly_stats(data.landing, data.store)
    return store_season_totals(data.store)


def season_reducers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate weekly points per player-season with each function in ``POINT_REDUCERS``."""
    aggregations = {
        name: ("fantasy_pts", agg_func) for name, agg_func in POINT_REDUCERS.items()
    }
    return scoring.reduce_seasons(Datasets(spark, landing_dir).scored, aggregations)


def season_stat_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Build season stat lines using per-column aggregate functions."""
    return scoring.aggregate_season(
        Datasets(spark, landing_dir).scored, STAT_LINE_REDUCERS
    )


def weekly_profile(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a one-row profile of the scored box scores for inspection before aggregation."""
    return quality.weekly_profile(Datasets(spark, landing_dir).scored)


def preview_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return deterministic ten-row previews of each season's scored rows and ID join keys."""
    data = Datasets(spark, landing_dir)
    return quality.build_previews(data.scored, data.stat_ids, data.crosswalk)


def stat_revision_audit(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Audit live updates and corrections for each player-week with multiple versions."""
    versions_df = canonical_lines(
        Datasets(spark, landing_dir).raw_stats, keep=["landed_at"]
    )
    return quality.audit_revisions(versions_df)
