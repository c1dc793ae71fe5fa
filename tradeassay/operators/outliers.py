"""Multivariate outlier detection on deal volume, price and value, per commodity.

Deals are scored by Mahalanobis distance. Each commodity's covariance matrix is factored once, and
a deal's distance is the norm of its whitened deviation from the commodity's mean.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log1p, sqrt, try_divide, when

from tradeassay.config import DetectorConfig
from tradeassay.functions.columns import (
    sum_columns,
    all_not_null,
    with_pushdown_barrier,
    flag,
)
from tradeassay.functions.distributions import chi_tail_3d
from tradeassay.functions.moments import has_overflowed, moments
from tradeassay.operators.pricing import stage_and_check_models
from tradeassay.scaling.skew import attach

OUTLIER_COLUMNS = ("mahalanobis_dist", "mahalanobis_pvalue", "statistical_outlier")

_FEATURE_COLUMNS = ("_shape_0", "_shape_1", "_shape_2")
_FEATURE_INDICES = range(len(_FEATURE_COLUMNS))
# Added to each variance so the distance stays defined for commodities with few or identical deals.
_RIDGE = 1e-6
# Distance cap for deals scored after fitting whose squared distance overflows.
_MAX_DISTANCE = 1e150


def outlier_variables() -> dict[str, Column]:
    """Return log volume, unit price and log value features, all null for rows with invalid inputs."""
    is_valid = (
        all_not_null(["commodity", "unit_price_usd"])
        & (col("volume_mt") > -1)
        & (col("total_value_usd") > -1)
    )
    values = (log1p("volume_mt"), col("unit_price_usd"), log1p("total_value_usd"))
    return {
        name: when(is_valid, value)
        for name, value in zip(_FEATURE_COLUMNS, values, strict=True)
    }


def outlier_aggregate() -> Column:
    """Return the moments aggregate over ``outlier_variables`` required by ``with_outlier_model``."""
    return moments(_FEATURE_COLUMNS).alias("shape_moments")


def with_outlier_model(summaries: DataFrame) -> DataFrame:
    """Replace the ``outlier_aggregate`` with the means and the Cholesky factor of the covariance.

    The factor is null if a commodity has fewer than two valid deals or if its moments overflowed,
    which is recorded in ``overflowed``.
    """
    summary = col("shape_moments")
    overflowed = has_overflowed(summary, len(_FEATURE_COLUMNS))
    bessel_correction = when(~col("overflowed"), try_divide(summary.n, summary.n - 1))
    cholesky: dict[tuple[int, int], Column] = {}
    for row in _FEATURE_INDICES:
        for column in range(row + 1):
            residual = summary.covariances[row][column] * bessel_correction
            for k in range(column):
                residual -= cholesky[row, k] * cholesky[column, k]
            if column < row:
                cholesky[row, column] = residual / cholesky[column, column]
            else:
                cholesky[row, row] = sqrt(F.abs(residual) + _RIDGE)
    model = {f"_mean_{i}": summary.means[i] for i in _FEATURE_INDICES}
    model |= {
        f"_factor_{row}{column}": value for (row, column), value in cholesky.items()
    }
    return (
        summaries.withColumn("overflowed", overflowed)
        .withColumns(model)
        .drop("shape_moments")
    )


def with_outlier_scores(deals_with_model: DataFrame, significance: float) -> DataFrame:
    """Add ``OUTLIER_COLUMNS`` to deals already joined to their commodity's model."""
    whitened: list[Column] = []
    for row, name in enumerate(_FEATURE_COLUMNS):
        residual = col(name) - col(f"_mean_{row}")
        for column, component in enumerate(whitened):
            residual -= col(f"_factor_{row}{column}") * component
        whitened.append(residual / col(f"_factor_{row}{row}"))
    distance = sqrt(sum_columns(z * z for z in whitened))
    raw_distance = col("mahalanobis_dist")
    capped_distance = when(raw_distance > _MAX_DISTANCE, _MAX_DISTANCE).otherwise(
        raw_distance
    )
    return (
        deals_with_model.withColumns(outlier_variables())
        .withColumn("mahalanobis_dist", distance)
        .withColumn("mahalanobis_dist", with_pushdown_barrier(capped_distance))
        .withColumn("mahalanobis_pvalue", chi_tail_3d(col("mahalanobis_dist")))
        .withColumn(
            "statistical_outlier", flag(col("mahalanobis_pvalue") < significance)
        )
    )


def score_outliers(
    ledger: DataFrame, significance: float = DetectorConfig.outlier_significance
) -> DataFrame:
    """Fit an outlier model per commodity on the whole ledger and add ``OUTLIER_COLUMNS``."""
    summaries = (
        ledger.withColumns(outlier_variables())
        .groupBy("commodity")
        .agg(outlier_aggregate())
    )
    models = stage_and_check_models(with_outlier_model(summaries), col("overflowed"))
    deals_with_model = attach(ledger, models, ["commodity"])
    return with_outlier_scores(deals_with_model, significance).select(
        *ledger.columns, *OUTLIER_COLUMNS
    )
