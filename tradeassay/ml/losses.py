"""Expected loss per shipment, for data where most losses are zero and a few are large."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, avg, col, exp, lit, log1p

from tradeassay.functions.columns import sum_columns, all_not_null, clip
from tradeassay.operators.shipments import delay_days
from tradeassay.scaling.staging import materialize

# Just enough L2 penalty to keep the fit well-defined with a constant feature or very few losses.
_RIDGE_PENALTY = 1e-4
# Fallback prediction when no settled shipment has a loss: positive, but less than a cent.
_NO_KNOWN_LOSS = 1e-6
# Clip predictions to this many natural-log units around the mean to keep them finite and positive.
_LOG_RANGE = 50.0


def with_expected_loss(
    shipments: DataFrame, variance_power: float = 1.5, delay_scale_days: float = 100.0
) -> DataFrame:
    """Add ``expected_loss``, keeping shipments with both timestamps and non-negative cargo value.

    Fits a Tweedie regression with a log link on the cargo value and delay of settled shipments. The
    delay feature is linear up to about ``delay_scale_days`` and logarithmic beyond that, so a
    mistyped year cannot dominate the fit.
    """
    is_valid = all_not_null(["deal_at", "shipped_at"]) & (col("cargo_value_usd") >= 0)
    features = {
        "_cargo": log1p("cargo_value_usd"),
        "_delay": asinh(delay_days() / delay_scale_days),
    }
    valid_df = shipments.filter(is_valid).withColumns(features)
    prediction = _fit_loss_model(
        valid_df.filter(col("loss_usd") >= 0), list(features), variance_power
    )
    return valid_df.select(*shipments.columns, prediction.alias("expected_loss"))


def _fit_loss_model(
    settled_df: DataFrame, features: list[str], variance_power: float
) -> Column:
    """Fit the model and return the predicted loss as an expression of the features.

    The solver iterates over a materialized copy of only the columns it needs.
    """
    training = materialize(
        settled_df.select(*features, "loss_usd"), sized=False, mean=avg("loss_usd")
    )
    mean_loss = training.figures["mean"]
    if not mean_loss:
        return lit(_NO_KNOWN_LOSS)
    scaled_df = training.frame.withColumn("label", col("loss_usd") / mean_loss)
    model = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=variance_power,
        linkPower=0.0,
        regParam=_RIDGE_PENALTY,
        tol=1e-4,
    ).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(scaled_df)
    )
    coefs = zip(features, model.coefficients.toArray().tolist(), strict=True)
    margin = model.intercept + sum_columns(coef * col(name) for name, coef in coefs)
    return mean_loss * exp(clip(margin, -_LOG_RANGE, _LOG_RANGE))
