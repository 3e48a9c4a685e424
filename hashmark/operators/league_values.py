"""Player valuation under each league's scoring rules, line-up and size.

Scoring every player for every league would require a cross join. Instead, leagues with identical
settings share one *format*, formats with identical weights share one *rule set*, and each rule set
scores only the players who could rank at the top of their position under it.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from hashmark.operators.boards import PLAYER_COLUMNS, exclude_positions, value_order
from hashmark.operators.joins import join_dimension
from hashmark.operators.ordering import add_row_number
from hashmark.operators.picking import top_per_group
from hashmark.operators.shortlists import build_shortlists
from hashmark.operators.valuation import Basis, value_shortlist
from hashmark.rules import BOARD_LENGTH, STATS
from hashmark.scratch import materialize

log = logging.getLogger(__name__)

AUCTION_BUDGET = 200

# SQL for the total number of starting slots across a league's teams.
STARTING_SLOTS_SQL = (
    "teams * aggregate(map_values(lineup), 0L, (slots, n) -> slots + greatest(n, 0))"
)

_HAS_NONZERO_WEIGHT = " OR ".join(f"weights.{stat} != 0" for stat in STATS)


def count_rule_set_usage(leagues: DataFrame) -> DataFrame:
    """Count the leagues per season and distinct set of nine scoring weights, ranked by usage."""
    rule_sets = materialize(
        leagues.groupBy("season", "weights").agg(expr("count(*) AS leagues"))
    )
    ranked = add_row_number(
        rule_sets, ["season"], [desc("leagues"), "weights"], "set_rank"
    )
    # Safe to broadcast: at most one row per season.
    season_totals = broadcast(
        rule_sets.groupBy("season").agg(expr("sum(leagues) AS total"))
    )
    return ranked.join(season_totals, "season").selectExpr(
        "season",
        "int(set_rank) AS set_rank",
        "weights.*",
        "leagues",
        "leagues / total AS share",
    )


def assign_league_formats(leagues: DataFrame) -> DataFrame:
    """Add ``rule_set`` and ``format`` ids, dropping and logging leagues with all-zero weights."""
    rule_set_sql = "sha2(to_json(struct(season, weights)), 256)"
    roster_settings_sql = "to_json(struct(teams, sort_array(map_entries(lineup))))"
    league_formats = materialize(
        leagues.selectExpr(
            "league_id",
            "season",
            "weights",
            "teams",
            "lineup",
            f"unhex({rule_set_sql}) AS rule_set",
            f"unhex(sha2(concat({rule_set_sql}, {roster_settings_sql}), 256)) AS format",
        )
    )
    excluded = league_formats.filter(f"NOT ({_HAS_NONZERO_WEIGHT})")
    excluded_count, example_id = excluded.selectExpr(
        "count(*)", "min(league_id)"
    ).first()
    if excluded_count:
        log.warning(
            "%d leagues have no usable scoring rule, for example %s",
            excluded_count,
            example_id,
        )
    return league_formats.filter(_HAS_NONZERO_WEIGHT)


def build_format_positions(
    formats: DataFrame, players: DataFrame, board_length: int = 0
) -> DataFrame:
    """Return one row per format and starting position, with ``starters`` and league-wide ``slots``.

    Players at other positions have no value and rank last. Those positions are included only when
    a format's starting positions have too few players to fill a board.
    """
    position_counts = players.groupBy("season", "position").count()
    distinct_formats = formats.drop("league_id").dropDuplicates(["format"])
    valued_count_sql = (
        "sum(if(starters IS NULL, 0, count)) OVER (PARTITION BY format) AS valued"
    )
    slots_sql = "nvl2(starters, greatest(bigint(starters) * teams, 0), NULL) AS slots"
    return materialize(
        join_dimension(distinct_formats, position_counts, ["season"], "inner")
        .selectExpr("* EXCEPT (lineup)", "lineup[position] AS starters")
        .selectExpr("*", valued_count_sql)
        .filter(f"starters IS NOT NULL OR valued < {board_length}")
        .selectExpr("* EXCEPT (count, valued)", slots_sql)
    )


def value_formats(
    positions: DataFrame, players: DataFrame, min_depth: int = 1
) -> DataFrame:
    """Value players down to replacement level, and at least ``min_depth`` per format and position.

    ``positions`` is the output of ``build_format_positions``.
    """
    with_depth = positions.selectExpr("*", f"greatest({min_depth}, slots + 1) AS depth")
    return value_shortlist(build_shortlists(with_depth, players), Basis(by=("format",)))


def expand_to_leagues(leagues: DataFrame, results: DataFrame) -> DataFrame:
    """Join each league to the results for its ``format``, which must be small, such as a board.

    Results are collected into one row per format before the join, so a format shared by most
    leagues is handled as an ordinary skewed key.
    """
    results_by_format = results.groupBy("format").agg(
        expr("collect_list(struct(* EXCEPT (format))) AS rows")
    )
    results_by_league = join_dimension(leagues, results_by_format, ["format"], "inner")
    return results_by_league.selectExpr("* EXCEPT (format, rows)", "inline(rows)")


def league_draft_boards(
    leagues: DataFrame, stat_sums: DataFrame, board_length: int = BOARD_LENGTH
) -> DataFrame:
    """Build a draft board for each league, ranked by tier, then value, then points."""
    formats = assign_league_formats(leagues)
    players = exclude_positions(stat_sums)
    valuations = value_formats(
        build_format_positions(formats, players, board_length), players, board_length
    )
    sort_keys = value_order(desc("fantasy_pts_season"), "player_id")
    boards = top_per_group(
        valuations, ["format"], sort_keys, board_length, "board_rank"
    ).select("format", "board_rank", *PLAYER_COLUMNS)
    return expand_to_leagues(formats.select("league_id", "format"), boards)


def compute_auction_values(
    leagues: DataFrame, stat_sums: DataFrame, budget: int = AUCTION_BUDGET
) -> DataFrame:
    """Compute each league's auction price for every player above replacement level.

    Every starting slot costs at least 1. The teams' remaining budget is allocated to these players
    in proportion to their value, across all of the league's starting positions.
    """
    formats = assign_league_formats(leagues)
    valuations = value_formats(
        build_format_positions(formats, stat_sums), stat_sums
    ).filter("vor > 0")
    shares = valuations.selectExpr(
        "*", "vor / sum(vor) OVER (PARTITION BY format) AS share"
    )
    player_cols = ["season", "player_id", "position", "vor"]
    surplus_sql = (
        f"greatest(bigint(teams) * {budget} - {STARTING_SLOTS_SQL}, 0) AS surplus"
    )
    surplus_budgets = formats.selectExpr("league_id", "format", surplus_sql)
    league_shares = expand_to_leagues(
        surplus_budgets, shares.select("format", *player_cols, "share")
    )
    return league_shares.selectExpr(
        "league_id", *player_cols, "1 + surplus * share AS price"
    )
