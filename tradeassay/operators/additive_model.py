"""Two-way fixed effects least squares (group and level) without dummy variables.

Rows are aggregated into cells, one per group and level. Given the level effects, the optimal group
effect is a mean, so demeaning eliminates any number of groups and leaves one equation per level.
These are solved by conjugate gradient, with O(levels) memory and one pass over the cells per
iteration. The iteration count depends on how well groups connect the levels, not on their number.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    size,
    struct,
    try_divide,
    var_pop,
    xxhash64,
)

from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, checkpointed, materialize

# A vector of this many effects takes 40 MB. A higher-cardinality column is not a plausible factor.
_MAX_LEVELS = 5_000_000
# The solver has converged when no level's mean residual exceeds this.
_CONVERGENCE_TOLERANCE = 1e-10


class TwoFactorFit(NamedTuple):
    """The ``fitted`` value per group and level, and the population stddev of the residuals."""

    cells: Staged
    sigma: float


def fit_two_factors(
    df: DataFrame, target_col: str, group_cols: Sequence[str], level_col: str
) -> TwoFactorFit:
    """Fit the target as a group effect plus a level effect. These columns must not contain nulls."""
    cells_df = checkpointed(
        df.groupBy(*group_cols, level_col).agg(
            xxhash64(level_col).alias("key"),
            count("*").cast("double").alias("n"),
            avg(target_col).alias("mean"),
            var_pop(target_col).alias("variance"),
        )
    )
    cell_effects_df = attach(
        cells_df, _solve_level_effects(cells_df, group_cols), ["key"]
    )
    fitted = materialize(
        _centre_by_group(
            cell_effects_df, group_cols, col("mean") - col("effect")
        ).select(
            *group_cols,
            level_col,
            "n",
            (col("mean") - col("centred")).alias("fitted"),
            (col("variance") + F.pow("centred", 2)).alias("error"),
        ),
        error=try_divide(F.sum(col("n") * col("error")), F.sum("n")),
    )
    sigma = math.sqrt(fitted.figures["error"] or 0.0)
    return TwoFactorFit(
        fitted.narrowed(lambda fitted_df: fitted_df.drop("n", "error")), sigma
    )


def _centre_by_group(
    cells_df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Add ``centred``: ``value`` minus its group mean, weighted by each cell's row count."""
    means_df = cells_df.groupBy(*group_cols).agg(
        (F.sum(col("n") * value) / F.sum("n")).alias("group_mean")
    )
    return attach(cells_df, means_df, group_cols).withColumn(
        "centred", value - col("group_mean")
    )


def _solve_level_effects(cells_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Solve for the level effects and return one ``effect`` per level ``key``."""
    levels = materialize(
        _centre_by_group(cells_df, group_cols, col("mean"))
        .groupBy("key")
        .agg(F.sum("n").alias("weight"), expr("sum(n * centred)").alias("imbalance"))
    )
    if levels.rows > _MAX_LEVELS:
        raise ValueError(f"Cannot fit an effect for each of {levels.rows} levels.")
    levels_table = levels.frame.toArrow().sort_by("key")
    keys, weights, rhs = (column.to_numpy() for column in levels_table.columns)
    # A group has at most one cell per level. Single-cell groups do not constrain the level effects.
    groups = checkpointed(
        cells_df.groupBy(*group_cols)
        .agg(collect_list(struct("key", "n")).alias("cells"))
        .filter(size("cells") > 1)
        .select("cells")
    )
    effects = _solve_conjugate_gradient(
        partial(_sum_centred_effects, groups, keys), rhs, weights
    )
    return cells_df.sparkSession.createDataFrame(
        pa.table({"key": keys, "effect": effects})
    )


def _sum_centred_effects(
    groups: DataFrame, keys: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Subtract the group's mean effect from each row's level effect and sum the result by level."""

    def centre_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_idx = batch["cells"].value_parent_indices().to_numpy()
            cell_keys, counts = (
                field.to_numpy() for field in batch["cells"].flatten().flatten()
            )
            level_idx = np.searchsorted(keys, cell_keys)
            means = np.bincount(group_idx, counts * effects[level_idx]) / np.bincount(
                group_idx, counts
            )
            contributions = counts * (effects[level_idx] - means[group_idx])
            yield pa.record_batch({"place": level_idx, "part": contributions})

    sums_df = (
        groups.mapInArrow(centre_batches, "place bigint, part double")
        .groupBy("place")
        .sum("part")
    )
    level_idx, contributions = (
        column.to_numpy() for column in sums_df.toArrow().columns
    )
    return np.bincount(level_idx, contributions, len(keys))


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    residual: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(effects) = residual``, using ``weights`` as a diagonal preconditioner."""
    effects = np.zeros_like(residual)
    direction = np.zeros_like(residual)
    prev_rho = 1.0
    tolerance = _CONVERGENCE_TOLERANCE * max(
        np.abs(residual / weights).max(initial=0) / 100, 1
    )
    for _ in range(10 * len(weights) + 10):
        if np.all(np.abs(residual) <= tolerance * weights):
            return effects
        rho = residual @ (residual / weights)
        direction = residual / weights + rho / prev_rho * direction
        product = matvec(direction)
        step_size = rho / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
    raise ArithmeticError("The level effects did not converge.")
