"""Fit a least-squares fair price model per commodity and score deals by their residuals."""

import warnings
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, log1p, sqrt, when

from tradeassay.config import LETTER_OF_CREDIT, OPEN_ACCOUNT, DetectorConfig
from tradeassay.functions.columns import sum_columns, all_not_null, flag
from tradeassay.functions.moments import least_squares, moments
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, materialize

SLOPE_COLUMNS = ("coef_spot", "coef_log_volume", "coef_lc", "coef_oa")
MODEL_SCHEMA = "commodity string, n_rows bigint, " + ", ".join(
    f"{name} double" for name in ("intercept", *SLOPE_COLUMNS, "sigma", "r2")
)
PRICE_COLUMNS = ("predicted_price", "price_residual", "price_zscore", "price_anomaly")

# A residual stddev below this fraction of the mean price is rounding noise around a perfect fit.
_MIN_STDDEV = 1e-6
# Relative deviation is meaningless when the fair price is near zero.
_MIN_FAIR_PRICE = 0.001
_MAX_REPORTED_FAILURES = 100


class UnsolvableModelWarning(UserWarning):
    """A commodity's model could not be fitted, so none of its deals can be flagged."""


def price_variables() -> dict[str, Column]:
    """Return the model's features followed by its target, all null for rows that cannot be priced."""
    is_priceable = _is_priceable()
    variables = [*_features().values(), col("unit_price_usd")]
    return {
        f"_price_{i}": when(is_priceable, value) for i, value in enumerate(variables)
    }


def price_aggregates() -> list[Column]:
    """Return the aggregates over ``price_variables`` required by ``with_price_model``."""
    variable_cols = [f"_price_{i}" for i in range(len(SLOPE_COLUMNS) + 1)]
    return [
        moments(variable_cols).alias("price_moments"),
        avg(F.abs(variable_cols[-1])).alias("price_level"),
    ]


def summarise_prices(deals: DataFrame) -> DataFrame:
    """Compute ``price_aggregates`` per commodity over priceable deals, in batch or streaming mode."""
    priceable_deals = deals.filter(_is_priceable()).withColumns(price_variables())
    return priceable_deals.groupBy("commodity").agg(*price_aggregates())


def with_price_model(summaries: DataFrame) -> DataFrame:
    """Replace the ``price_aggregates`` with fitted coefficients, residual stddev and R-squared."""
    fit = col("_fit")
    sigma = sqrt(fit.residual_variance)
    model = {
        "n_rows": col("price_moments.n"),
        "intercept": fit.intercept,
        **{name: fit.slopes[i] for i, name in enumerate(SLOPE_COLUMNS)},
        "sigma": when(sigma < _MIN_STDDEV * col("price_level"), 0.0).otherwise(sigma),
        "r2": fit.r2,
    }
    fitted = summaries.withColumn("_fit", least_squares(col("price_moments")))
    return fitted.withColumns(model).drop("_fit", "price_moments", "price_level")


def fit_price_models(ledger: DataFrame) -> DataFrame:
    """Regress unit price on spot price, log volume and payment method for each commodity."""
    return with_price_model(summarise_prices(ledger))


def lacks_price_model() -> Column:
    """Return a predicate for commodities that have priceable deals but no model due to overflow."""
    return (col("n_rows") > 0) & col("sigma").isNull()


def stage_and_check_models(models: DataFrame, has_failed: Column) -> Staged:
    """Materialize models, warn on failed fits and list those commodities in the ``unsolvable`` metric."""
    staged = materialize(models, failures=count_if(has_failed))
    failed_commodities = []
    if failure_count := staged.figures["failures"]:
        failed_df = (
            staged.frame.filter(has_failed)
            .select("commodity")
            .distinct()
            .orderBy("commodity")
        )
        failed_commodities = [
            row.commodity for row in failed_df.take(_MAX_REPORTED_FAILURES)
        ]
        message = f"A price overflows {failure_count} model(s); these deals go unscored: {failed_commodities}"
        warnings.warn(message, UnsolvableModelWarning, stacklevel=2)
    return replace(staged, figures={"unsolvable": failed_commodities})


def with_price_scores(deals_with_model: DataFrame, zscore_limit: float) -> DataFrame:
    """Add ``PRICE_COLUMNS`` to deals already joined to their commodity's model."""
    terms = (col(slope) * feature for slope, feature in _features().items())
    residual = col("price_residual")
    sigma = col("sigma")
    zscore = when(sigma > 0, residual / sigma).when(residual.isNotNull(), 0.0)
    predicted = when(_is_priceable(), col("intercept") + sum_columns(terms))
    return (
        deals_with_model.withColumn("predicted_price", predicted)
        .withColumn("price_residual", col("unit_price_usd") - col("predicted_price"))
        .withColumn("price_zscore", zscore)
        .withColumn("price_anomaly", flag(F.abs("price_zscore") > zscore_limit))
    )


def score_prices(
    deals: DataFrame,
    models: DataFrame | Staged,
    zscore_limit: float = DetectorConfig.price_zscore_limit,
) -> DataFrame:
    """Add ``PRICE_COLUMNS`` using ``models``; deals without a model get nulls and are not flagged."""
    if not isinstance(models, Staged):
        models = stage_and_check_models(models, lacks_price_model())
    deals_with_model = attach(deals, models, ["commodity"])
    return with_price_scores(deals_with_model, zscore_limit).select(
        *deals.columns, *PRICE_COLUMNS
    )


def find_mispriced_deals(scored_deals: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Return the deals whose relative deviation from the fair price exceeds ``tolerance``."""
    unit_price = col("unit_price_usd")
    fair_price = col("predicted_price")
    deviation = col("gap")
    return (
        scored_deals.select(
            "transaction_id", "commodity", "unit_price_usd", "predicted_price"
        )
        .withColumn(
            "gap",
            when(fair_price > _MIN_FAIR_PRICE, (unit_price - fair_price) / fair_price),
        )
        .filter(F.abs(deviation) > tolerance)
        .withColumn("direction", when(deviation > 0, "over").otherwise("under"))
    )


def _features() -> dict[str, Column]:
    method = col("payment_method")
    values = (
        col("market_spot_price"),
        log1p("volume_mt"),
        flag(method == LETTER_OF_CREDIT).cast("double"),
        flag(method == OPEN_ACCOUNT).cast("double"),
    )
    return dict(zip(SLOPE_COLUMNS, values, strict=True))


def _is_priceable() -> Column:
    has_required_fields = all_not_null(
        ["commodity", "market_spot_price", "unit_price_usd"]
    )
    return has_required_fields & (col("volume_mt") > -1)
