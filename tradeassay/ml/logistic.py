"""Logistic regression on a small number of binary flags.

With k flags there are only 2^k feature combinations, so one aggregation gives the sufficient
statistics, and Newton's method finds the exact optimum without another pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tradeassay.functions.columns import sum_columns, flag

_MAX_FLAGS = 16
_MAX_STEPS = 200
_MIN_STEP_SIZE = 1e-12


def fit_flag_model(df: DataFrame, flags: Sequence[Column], label_col: str) -> Column:
    """Fit on the rows labelled 0 or 1, and return the probability of label 1 as an expression.

    Class weights are balanced. The coefficients, but not the intercept, have an L2 penalty of half
    their sum of squares. The probability is null if either class is absent.
    """
    if len(flags) > _MAX_FLAGS:
        raise ValueError(f"At most {_MAX_FLAGS} flags are supported, not {len(flags)}.")
    features = [flag(condition) for condition in flags]
    train_df = df.filter(col(label_col).isin(0, 1))
    groups = np.array(
        sorted(train_df.groupBy(label_col, *features).count().collect()), dtype=float
    )
    if len(groups) == 0 or len(set(groups[:, 0])) < 2:
        return lit(None).cast("double")

    labels = groups[:, 0].astype(int)
    counts = groups[:, -1]
    weights = counts * counts.sum() / (2 * np.bincount(labels, counts)[labels])
    design = np.column_stack([np.ones(len(groups)), groups[:, 1:-1]])
    intercept, *coefs = _minimise_loss(design, labels, weights).tolist()
    margin = intercept + sum_columns(
        coef * feature for coef, feature in zip(coefs, features)
    )
    return 1 / (1 + exp(-margin))


def _minimise_loss(
    design: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Solve for the coefficients with Newton's method, damping steps to avoid overshooting."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    theta = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        margin = design @ theta
        p_pos = 1 / (1 + np.exp(-margin))
        p_neg = 1 / (1 + np.exp(margin))
        gradient = (
            design.T @ (weights * np.where(labels, -p_neg, p_pos)) + penalty @ theta
        )
        step = np.linalg.solve(
            design.T * (weights * p_pos * p_neg) @ design + penalty, gradient
        )
        step_size = np.abs(design @ step).max()
        theta -= step / max(step_size, 1.0)
        if step_size < _MIN_STEP_SIZE:
            break
    return theta
