"""A mergeable aggregate of means and covariances, and linear models fitted from it.

Partial aggregation reduces each group to a few dozen values before the shuffle. Models are fitted
from these sufficient statistics, so Python receives one row per model rather than raw transactions.
"""

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle the solvers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A standard deviation this small relative to the mean is floating-point error from merging partial
# aggregates of a constant column.
ZERO_SPREAD_TOLERANCE = 1e-13
# Means within this relative tolerance differ only by summation error and are treated as equal.
_SUMMATION_TOLERANCE = 1e-11
# Eigenvalues of the feature correlation matrix below this tolerance indicate collinearity.
_COLLINEARITY_TOLERANCE = 1e-12

_LEAST_SQUARES_SCHEMA = (
    "intercept double, slopes array<double>, residual_variance double, r2 double"
)
_GRADIENT_DESCENT_SCHEMA = (
    "steps array<struct<cost: double, theta: array<double>>>, "
    "intercept double, slopes array<double>, r2 double"
)


def moments(columns: Sequence[str]) -> Column:
    """Aggregate columns into ``struct<n, means, covariances>``. They must be null on the same rows.

    ``covariances`` is the lower triangle of the population covariance matrix, row by row.
    """
    quoted_names = [f"`{name}`" for name in columns]
    count = f"count({quoted_names[0]})"
    means = ", ".join(f"try_divide(sum({name}), {count})" for name in quoted_names)
    lower_triangle = []
    for row, name in enumerate(quoted_names):
        entries = [f"covar_pop({name}, {other})" for other in quoted_names[:row]] + [
            f"var_pop({name})"
        ]
        lower_triangle.append(f"array({', '.join(entries)})")
    return expr(
        f"struct({count} AS n, array({means}) AS means, "
        f"array({', '.join(lower_triangle)}) AS covariances)"
    )


def pooled_moments(
    summary: Column, num_variables: int, window: WindowSpec, origin: Column
) -> Column:
    """Merge the ``moments`` summaries in a window frame into the moments of their underlying rows.

    Means are centred on ``origin``, the means of any one summary, to limit numerical cancellation.
    """
    count = F.sum(summary.n).over(window)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(summary.n * value).over(window), count)

    def offset_from_origin(axis: int) -> Column:
        delta = summary.means[axis] - origin[axis]
        return when(
            F.abs(delta) <= _SUMMATION_TOLERANCE * F.abs(origin[axis]), 0.0
        ).otherwise(delta)

    def covariance(row: int, column: int) -> Column:
        second_moment = (
            summary.covariances[row][column] + offsets[row] * offsets[column]
        )
        pooled = weighted_mean(second_moment) - mean_offsets[row] * mean_offsets[column]
        return F.abs(pooled) if row == column else pooled

    axes = range(num_variables)
    offsets = [offset_from_origin(axis) for axis in axes]
    mean_offsets = [weighted_mean(offset) for offset in offsets]
    lower_triangle = (
        array(*(covariance(row, column) for column in range(row + 1))) for row in axes
    )
    return struct(
        zeroifnull(count).alias("n"),
        array(*(origin[axis] + mean_offsets[axis] for axis in axes)).alias("means"),
        array(*lower_triangle).alias("covariances"),
    )


def has_overflowed(summary: Column, num_variables: int) -> Column:
    """Return whether any variance in a ``moments`` summary overflowed to infinity or NaN."""
    variances = (summary.covariances[axis][axis] for axis in range(num_variables))
    # Spark orders NaN above infinity.
    return greatest(*variances, lit(0.0)) >= float("inf")


def least_squares(summary: Column) -> Column:
    """Regress the last variable of a ``moments`` summary on the others; null for an empty group.

    Returns ``struct<intercept, slopes, residual_variance, r2>``. If the solution is not unique,
    selects the one whose coefficients, including the intercept, have the minimum Euclidean norm.
    """
    return _fit_per_summary(
        summary, _LEAST_SQUARES_SCHEMA, lambda regression: regression.solve()
    )


def gradient_descent(summary: Column, learning_rate: float, num_steps: int) -> Column:
    """Fit the ``least_squares`` regression by full-batch gradient descent on standardised features.

    Returns ``struct<steps, intercept, slopes, r2>``: the cost before and the parameters after each
    step, and the final model in original units. The full-batch gradient depends on the rows only
    through their moments, so the entire fit needs a single pass over the data.
    """
    return _fit_per_summary(
        summary,
        _GRADIENT_DESCENT_SCHEMA,
        lambda regression: regression.descend(learning_rate, num_steps),
    )


def _fit_per_summary(
    summary: Column, schema_ddl: str, fit: Callable[["_Regression"], dict]
) -> Column:
    result_schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def fit_models(summaries: pa.Array) -> pa.Array:
        groups = summaries.to_pylist()
        models = [
            fit(_Regression(group)) if _is_solvable(group) else None for group in groups
        ]
        return pa.array(models, arrow_type)

    return fit_models(summary)


def _is_solvable(summary: dict) -> bool:
    """Return whether the group is non-empty and all its covariances are finite (no overflow)."""
    return summary["n"] > 0 and all(
        np.isfinite(row).all() for row in summary["covariances"]
    )


class _Regression:
    """Linear regression for a single group, using standardised features."""

    def __init__(self, summary: dict):
        means = np.array(summary["means"])
        covariance = np.zeros((len(means), len(means)))
        for row, entries in enumerate(summary["covariances"]):
            covariance[row, : row + 1] = covariance[: row + 1, row] = entries
        stddevs = np.sqrt(covariance.diagonal())
        has_variance = stddevs > ZERO_SPREAD_TOLERANCE * np.abs(means)
        covariance = covariance * np.outer(has_variance, has_variance)

        self.feature_means = means[:-1]
        self.target_mean = means[-1]
        self.divisors = np.where(has_variance, stddevs, 1.0)[:-1]
        self.correlation = covariance[:-1, :-1] / np.outer(self.divisors, self.divisors)
        self.with_target = covariance[:-1, -1] / self.divisors
        self.target_variance = covariance[-1, -1]

    def solve(self) -> dict:
        eigenvalues, eigenvectors = np.linalg.eigh(self.correlation)
        is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
        basis = eigenvectors[:, is_nonzero]
        theta = np.r_[
            self.target_mean,
            basis @ (basis.T @ self.with_target / eigenvalues[is_nonzero]),
        ]

        # Null-space components do not affect predictions, so project them out of the coefficients
        # to get the minimum-norm solution.
        null_basis = eigenvectors[:, ~is_nonzero] / self.divisors[:, None]
        null_basis, _ = np.linalg.qr(
            np.vstack([-self.feature_means @ null_basis, null_basis])
        )
        coefficients = self._in_original_units(theta)
        coefficients -= null_basis @ (null_basis.T @ coefficients)
        return {
            **self._model(coefficients, theta),
            "residual_variance": self._squared_error(theta),
        }

    def descend(self, learning_rate: float, num_steps: int) -> dict:
        theta = np.zeros(len(self.divisors) + 1)
        history = []
        for _ in range(num_steps):
            cost = self._squared_error(theta) / 2
            slope_gradient = self.correlation @ theta[1:] - self.with_target
            theta = (
                theta
                - learning_rate * np.r_[theta[0] - self.target_mean, slope_gradient]
            )
            history.append({"cost": cost, "theta": theta.tolist()})
        return {**self._model(self._in_original_units(theta), theta), "steps": history}

    def _squared_error(self, theta: np.ndarray) -> float:
        bias, weights = theta[0], theta[1:]
        explained_variance = weights @ (
            2 * self.with_target - self.correlation @ weights
        )
        return float(
            (bias - self.target_mean) ** 2
            + max(self.target_variance - explained_variance, 0.0)
        )

    def _in_original_units(self, theta: np.ndarray) -> np.ndarray:
        slopes = theta[1:] / self.divisors
        return np.r_[theta[0] - slopes @ self.feature_means, slopes]

    def _model(self, coefficients: np.ndarray, theta: np.ndarray) -> dict:
        r2 = (
            1 - self._squared_error(theta) / self.target_variance
            if self.target_variance
            else 0
        )
        intercept, *slopes = coefficients.tolist()
        return {"intercept": intercept, "slopes": slopes, "r2": float(r2)}
