"""Logistic regression on categorical features.

Examples with the same feature levels are interchangeable, so a single Spark aggregation reduces the
training set to a contingency table. Its size is bounded by the product of the feature cardinalities.
Fitting therefore takes one pass over the data, and the result is independent of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    map_from_arrays,
    try_element_at,
)

_MAX_CELLS = 200_000
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    """Models log-odds as an ``intercept`` plus one weight per feature level. Unseen levels have zero weight."""

    intercept: float
    weights: Mapping[str, Mapping[str, float]]

    def score(self) -> Column:
        """Return the predicted probability of a true label, computed from the feature columns."""
        log_odds = lit(self.intercept)
        for feature, level_weights in self.weights.items():
            weight_map = map_from_arrays(
                lit(list(level_weights)), lit(list(level_weights.values()))
            )
            log_odds += coalesce(try_element_at(weight_map, col(feature)), lit(0.0))
        return 1 / (1 + exp(-log_odds))


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, ridge: float = 1.0
) -> LogisticModel:
    """Fit a model of boolean ``label_col`` on non-null string ``feature_cols``. With no training rows, every score is 0.5."""
    counts_df = train_df.groupBy(*feature_cols).agg(
        count(label_col).alias("_examples"), count_if(label_col).alias("_positives")
    )
    cells = counts_df.orderBy(*feature_cols).take(_MAX_CELLS + 1)
    if len(cells) > _MAX_CELLS:
        raise ValueError(
            f"The features have more than {_MAX_CELLS} combinations of levels"
        )

    levels = sorted(
        {(feature, cell[feature]) for cell in cells for feature in feature_cols}
    )
    level_to_index = {level: index for index, level in enumerate(levels, start=1)}
    design_matrix = np.zeros((len(cells), len(levels) + 1))
    for row, cell in zip(design_matrix, cells):
        row[
            [0, *(level_to_index[feature, cell[feature]] for feature in feature_cols)]
        ] = 1
    totals, positives = (
        np.array([cell[name] for cell in cells], dtype=float)
        for name in ("_examples", "_positives")
    )

    coefficients = _solve_newton(design_matrix, totals, positives, ridge).tolist()
    weights: dict[str, dict[str, float]] = {}
    for (feature, level), index in level_to_index.items():
        weights.setdefault(feature, {})[level] = coefficients[index]
    return LogisticModel(coefficients[0], weights)


def _solve_newton(
    design_matrix: np.ndarray, totals: np.ndarray, positives: np.ndarray, ridge: float
) -> np.ndarray:
    def loss(coefficients: np.ndarray) -> float:
        log_odds = design_matrix @ coefficients
        return (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + ridge / 2 * coefficients @ coefficients
        )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (totals * probabilities - positives)
            + ridge * coefficients
        )
        hessian = (
            design_matrix.T * (totals * probabilities * (1 - probabilities))
        ) @ design_matrix + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > _TOLERANCE and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() <= _TOLERANCE:
            break
    return coefficients
