"""Regression of unit price on volume, spot price and country risk, pooled across commodities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, lit, posexplode, try_element_at

from tradeassay.config import ScreeningConfig
from tradeassay.functions.columns import all_not_null, explode_records
from tradeassay.functions.rules import jurisdiction_risk
from tradeassay.operators.regression import (
    equation,
    fit_linear,
    prediction,
    standardise,
)
from tradeassay.plans.outputs import Outputs, collect_summary
from tradeassay.scaling.staging import checkpointed
from tradeassay.sources.files import read_table

_FEATURES = ("volume_mt", "market_spot_price", "country_risk")
_TARGET = "unit_price_usd"
# Feature aliases for output column names, and labels for the formatted equation.
_SHORT_NAMES = ("volume", "spot", "risk")
_LABELS = ("Volume_MT", "Market_Price", "Country_Risk")


def feature_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the three regression features to zero mean and unit variance.

    Gradient descent needs features on a common scale, which also makes their effects comparable.
    """
    zscore_columns = {
        feature: f"{short_name}_z"
        for feature, short_name in zip(_FEATURES, _SHORT_NAMES)
    }
    standardised = standardise(_load_priced_deals(spark, data_dir), zscore_columns)
    return standardised.select("transaction_id", *zscore_columns.values())


def price_regression_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed-form fit and equation for unit price on volume, spot and country risk."""
    fits = fit_linear(_load_priced_deals(spark, data_dir), _FEATURES, _TARGET)
    return fits.select(
        *_exact_fit_columns(), equation(col("exact"), _LABELS).alias("equation")
    )


def commodity_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate regression per commodity to identify its price drivers.

    A negative ``coef_volume`` is a bulk discount. A positive ``coef_risk`` means that vendors in
    high-risk countries charge more, suggesting over-invoicing. Pooling commodities obscures both.
    """
    deals = _load_priced_deals(spark, data_dir).filter(col("commodity").isNotNull())
    fits = fit_linear(deals, _FEATURES, _TARGET, by=["commodity"])
    return fits.select("commodity", *_exact_fit_columns())


def price_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's predicted price and residual from the unit-price regression."""
    deals = _load_priced_deals(spark, data_dir)
    (model,) = fit_linear(deals, _FEATURES, _TARGET).select("exact").first()
    predicted = lit(None).cast("double")
    if model is not None:
        predicted = prediction(model.intercept, dict(zip(_FEATURES, model.slopes)))
    residual = col(_TARGET) - predicted
    return deals.select(
        "transaction_id",
        _TARGET,
        predicted.alias("predicted_price"),
        residual.alias("residual"),
    )


def price_regression_descent(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = 0.1,
    steps: int = 1_000,
) -> DataFrame:
    """Fit the unit-price regression by gradient descent; return cost and parameters per iteration.

    The cost history shows whether the learning rate and step count were sufficient to converge.
    """
    deals = _load_priced_deals(spark, data_dir)
    return _get_iteration_history(
        fit_linear(deals, _FEATURES, _TARGET, learning_rate=learning_rate, steps=steps)
    )


def price_regression_compare(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    learning_rate: float = 0.1,
    steps: int = 1_000,
) -> DataFrame:
    """Compare the closed-form and gradient descent coefficients fitted on the same rows.

    The gradient descent cost history is written as CSV, and the report includes both equations.
    """
    deals = _load_priced_deals(spark, data_dir)
    fits = checkpointed(fit_linear(deals, _FEATURES, _TARGET, (), learning_rate, steps))
    exact, descent = col("exact"), col("descent")

    writer = Outputs(spark, "price_regression_compare", output_dir)
    writer.csv(
        "descent_costs", _get_iteration_history(fits).select("iteration", "cost")
    )
    equations = fits.select(
        equation(exact, _LABELS).alias("normal_equation"),
        equation(descent, _LABELS).alias("descent_equation"),
    )
    writer.report(**collect_summary(equations))

    scaled_coefs = try_element_at(descent.steps, lit(-1)).theta
    terms = explode_records(
        {
            "term": term,
            "normal_coef": array_prepend(exact.slopes, exact.intercept)[index],
            "descent_scaled_coef": scaled_coefs[index],
            "descent_coef": array_prepend(descent.slopes, descent.intercept)[index],
        }
        for index, term in enumerate(("intercept", *_FEATURES))
    )
    difference = F.abs(col("normal_coef") - col("descent_coef"))
    metrics = {
        "abs_difference": difference,
        "r2_normal": exact.r2,
        "r2_descent": descent.r2,
    }
    return (
        fits.select("exact", "descent", terms)
        .withColumns(metrics)
        .drop("exact", "descent")
    )


def _load_priced_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deals with non-null features and target, adding country risk on a 0-10 scale."""
    ledger = read_table(spark, data_dir, "ledger")
    deals = ledger.withColumn("country_risk", 10 * jurisdiction_risk(ScreeningConfig()))
    return deals.filter(all_not_null([*_FEATURES, _TARGET]))


def _exact_fit_columns() -> list[Column]:
    model = col("exact")
    slopes = (
        model.slopes[index].alias(f"coef_{name}")
        for index, name in enumerate(_SHORT_NAMES)
    )
    return [
        col("n_rows"),
        model.intercept.alias("intercept"),
        *slopes,
        model.r2.alias("r2"),
    ]


def _get_iteration_history(fits: DataFrame) -> DataFrame:
    theta_columns = [f"theta_{short_name}" for short_name in ("bias", *_SHORT_NAMES)]
    return fits.select(posexplode("descent.steps").alias("iteration", "step")).select(
        "iteration",
        "step.cost",
        *(
            col("step.theta")[index].alias(name)
            for index, name in enumerate(theta_columns)
        ),
    )
