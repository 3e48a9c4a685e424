"""Schedule-adjusted ratings, fitted jointly for players and opposing clubs.

Per season and position, points = mean + player effect + opponent effect, with a ridge penalty on
the effects. Given the opponent effects, each player effect has a closed form. A distributed
aggregation therefore eliminates the players (Schur complement), leaving one coefficient per pair of
clubs faced by the same player. This system does not grow with the number of players and is solved
in a single task.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from hashmark.operators.joins import join_dimension
from hashmark.operators.shaping import union_all
from hashmark.scratch import materialize

RIDGE_PENALTY = 4.0

# The error in any effect is bounded by the largest residual divided by the penalty.
RESIDUAL_TOLERANCE = 1e-9
MAX_STEPS = 1000

GROUP_KEYS = ["season", "position"]
PLAYER = ["player_id", *GROUP_KEYS]
CLUB = ["opponent_team", *GROUP_KEYS]


def compute_adjusted_ratings(
    games: DataFrame, penalty: float = RIDGE_PENALTY
) -> DataFrame:
    """Compute a ``rating`` (mean plus effect) per season, position and player or opponent."""
    pair_totals = materialize(
        games.groupBy(*PLAYER, "opponent_team").agg(
            expr("count(*) AS n"), expr("sum(fantasy_pts) AS total")
        )
    )
    # Safe to broadcast: at most one row per season and starting position.
    means = materialize(
        pair_totals.groupBy(*GROUP_KEYS).agg(expr("sum(total) / sum(n) AS mean"))
    )
    centred = pair_totals.join(broadcast(means), GROUP_KEYS).selectExpr(
        "*", "total - n * mean AS excess"
    )

    def solve_group(system: pa.Table) -> pa.Table:
        return _solve_club_effects(system, penalty)

    schema = "season smallint, position string, opponent_team string, effect double"
    club_effects = (
        _build_club_equations(centred, penalty)
        .groupBy(*GROUP_KEYS)
        .applyInArrow(solve_group, schema)
    )
    fitted = join_dimension(centred, materialize(club_effects), CLUB, "inner")
    effect_exprs = {
        ("player", "player_id"): f"sum(excess - n * effect) / (sum(n) + {penalty})",
        ("opponent", "opponent_team"): "max(effect)",
    }
    return union_all(
        fitted.groupBy(
            *GROUP_KEYS, lit(kind).alias("kind"), col(id_column).alias("id")
        ).agg(
            expr("sum(n) AS observations"), expr(f"max(mean) + {effect_sql} AS rating")
        )
        for (kind, id_column), effect_sql in effect_exprs.items()
    )


def _build_club_equations(centred: DataFrame, penalty: float) -> DataFrame:
    """Build the upper triangle of the clubs' normal equations.

    The right-hand side is stored in the ``target`` column of the diagonal entries.
    """
    players = centred.groupBy(*PLAYER).agg(
        expr("collect_list(struct(opponent_team AS club, n, excess)) AS faced"),
        expr(f"double(sum(n) + {penalty}) AS weight"),
        expr("sum(excess) AS excess"),
    )
    return (
        players.selectExpr("*", "explode(faced) AS a")
        .selectExpr("*", "explode(faced) AS b")
        .filter("a.club <= b.club")
        .groupBy(col("a.club").alias("club"), col("b.club").alias("other"), *GROUP_KEYS)
        .agg(
            expr(
                "sum(if(a.club = b.club, a.n, 0) - a.n * b.n / weight) AS coefficient"
            ),
            expr(
                "sum(if(a.club = b.club, a.excess - a.n * excess / weight, 0)) AS target"
            ),
        )
    )


def _solve_club_effects(system: pa.Table, penalty: float) -> pa.Table:
    """Solve one group's sparse system by Jacobi-preconditioned conjugate gradients."""
    clubs = system["club"].unique()
    row_idx, col_idx = (
        pc.index_in(system[name], clubs).to_numpy() for name in ("club", "other")
    )
    coefficients = system["coefficient"].to_numpy()
    diagonal = np.bincount(row_idx, coefficients * (row_idx == col_idx)) + penalty
    off_diagonal = coefficients * (row_idx != col_idx)

    residual = np.bincount(row_idx, system["target"].to_numpy())
    effect = np.zeros(len(clubs))
    direction = np.zeros(len(clubs))
    prev_rho = np.inf
    for _ in range(MAX_STEPS):
        if np.abs(residual).max() < RESIDUAL_TOLERANCE:
            break
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
        matvec = (
            diagonal * direction
            + np.bincount(row_idx, off_diagonal * direction[col_idx])
            + np.bincount(col_idx, off_diagonal * direction[row_idx])
        )
        step_size = rho / (direction @ matvec)
        prev_rho = rho
        effect = effect + step_size * direction
        residual = residual - step_size * matvec
    else:
        raise RuntimeError(f"Opponent effects did not converge in {MAX_STEPS} steps")
    group_columns = {
        name: pa.repeat(system[name][0], len(clubs)) for name in GROUP_KEYS
    }
    return pa.table({**group_columns, "opponent_team": clubs, "effect": effect})
