"""L2-regularized regression on a few features, fitted from single-pass Spark aggregations.

Unlike the MLlib estimators, these also accept an empty training set or a constant feature, both of
which occur with a new season or a position with little data.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row

from hashmark.functions.sql import literal

MAX_STEPS = 200
STEP_TOLERANCE = 1e-10


def _moments_sql(features: Sequence[str], weight: str, target: str) -> list[str]:
    """Build SQL for the upper triangle of X'WX and for X'y."""
    pairs = combinations_with_replacement(features, 2)
    gram_sql = ", ".join(f"coalesce(sum({weight} * {a} * {b}), 0D)" for a, b in pairs)
    xty_sql = ", ".join(
        f"coalesce(sum({target} * {feature}), 0D)" for feature in features
    )
    return [f"array({gram_sql}) AS gram", f"array({xty_sql}) AS pull"]


def _solve_newton_step(
    moments: Row, penalty: float, coefficients: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step from ``coefficients``, given the moments and the ridge penalty."""
    upper = np.zeros((len(coefficients), len(coefficients)))
    upper[np.triu_indices(len(coefficients))] = moments.gram
    hessian = upper + np.triu(upper, 1).T + penalty * np.eye(len(coefficients))
    return np.linalg.solve(hessian, np.array(moments.pull) - penalty * coefficients)


def linear_predictor_sql(features: Sequence[str], coefficients: Sequence[float]) -> str:
    """Build SQL for the dot product of the features and coefficients."""
    terms = (
        f"{literal(float(c))} * {feature}" for feature, c in zip(features, coefficients)
    )
    return f"({' + '.join(terms)})"


def probability(features: Sequence[str], coefficients: Sequence[float]) -> str:
    """Build SQL that applies the logistic function to ``linear_predictor_sql``."""
    return f"(1 / (1 + exp(-{linear_predictor_sql(features, coefficients)})))"


def fit_linear(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: float,
    weight: str = "1D",
) -> np.ndarray:
    """Minimize the weighted squared error plus ``penalty`` times the squared coefficients."""
    moments = rows.selectExpr(
        *_moments_sql(features, weight, f"{weight} * {label}")
    ).first()
    return _solve_newton_step(moments, penalty, np.zeros(len(features)))


def fit_logistic(
    rows: DataFrame, features: Sequence[str], label: str, penalty: float
) -> np.ndarray:
    """Minimize the summed log loss plus ``penalty`` times half the squared coefficients.

    Newton's method scans ``rows`` once per iteration, about six times in total, so checkpoint the
    input first. A step that increases the loss is halved (backtracking line search).
    """
    coefficients = np.zeros(len(features))
    best_loss = np.inf
    step = np.zeros(len(features))
    for _ in range(MAX_STEPS):
        candidate = coefficients + step
        moments = (
            rows.selectExpr(
                "*",
                f"{linear_predictor_sql(features, candidate)} AS _z",
                f"double({label}) AS _y",
            )
            .selectExpr("*", "1 / (1 + exp(-_z)) AS _p")
            .selectExpr(
                *_moments_sql(features, "_p * (1 - _p)", "(_y - _p)"),
                "coalesce(sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - _y * _z), 0D) AS loss",
            )
            .first()
        )
        loss = moments.loss + penalty * (candidate @ candidate) / 2
        if loss > best_loss * (1 + STEP_TOLERANCE):
            step = step / 2
        else:
            coefficients = candidate
            best_loss = loss
            step = _solve_newton_step(moments, penalty, candidate)
        if np.abs(step).max() <= STEP_TOLERANCE * np.abs(coefficients).max() + 1e-15:
            return coefficients + step
    raise RuntimeError(f"Logistic regression did not converge in {MAX_STEPS} steps")
