"""Single-pass linear regression on arbitrary columns, in closed form or by gradient descent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    format_string,
    lit,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from tradeassay.functions.columns import sum_columns, all_not_null
from tradeassay.functions.moments import (
    ZERO_SPREAD_TOLERANCE,
    gradient_descent,
    least_squares,
    moments,
)


def standardise(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add each feature under its mapped name, scaled to mean 0 and population variance 1.

    A constant feature becomes 0.
    """
    stats = df.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in features)
    ).first()
    zscores = {}
    for name, output_name in features.items():
        mean, stddev = stats[name]
        has_variance = mean is not None and stddev > ZERO_SPREAD_TOLERANCE * abs(mean)
        zscores[output_name] = (
            (col(name) - mean) / stddev if has_variance else col(name) - col(name)
        )
    return df.withColumns(zscores)


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    learning_rate: float = 0.1,
    steps: int = 1_000,
) -> DataFrame:
    """Return ``n_rows`` and the ``exact`` and ``descent`` models per group (one row without ``by``).

    Rows with a null feature or target are dropped. See ``least_squares`` and ``gradient_descent``
    for the models' fields; a model is only computed if its column is selected.
    """
    variables = [*features, target]
    summaries = (
        df.filter(all_not_null(variables))
        .groupBy(*by)
        .agg(moments(variables).alias("all"))
    )
    return summaries.select(
        *by,
        col("all.n").alias("n_rows"),
        least_squares(col("all")).alias("exact"),
        gradient_descent(col("all"), learning_rate, steps).alias("descent"),
    )


def prediction(intercept: float, slopes: Mapping[str, float]) -> Column:
    """Return the linear model's prediction for each row."""
    return sum_columns(
        [lit(intercept), *(col(name) * slope for name, slope in slopes.items())]
    )


def r_squared(target: str, predicted: Column) -> Column:
    """Return an aggregate for the coefficient of determination, which is 0 for a constant target."""
    mse = avg(F.pow(col(target) - predicted, 2))
    actual = when(predicted.isNotNull(), col(target))
    has_variance = stddev_pop(actual) > ZERO_SPREAD_TOLERANCE * F.abs(avg(actual))
    return when(has_variance, 1 - mse / var_pop(actual)).when(~has_variance, 0.0)


def equation(model: Column, labels: Sequence[str]) -> Column:
    """Format a model to 4 decimals, e.g. ``y = 1.5000 -0.2000·Volume``; null if the model is null."""
    terms = (
        format_string("%+.4f·%s", model.slopes[i], lit(label))
        for i, label in enumerate(labels)
    )
    text = concat_ws(" ", format_string("y = %.4f", model.intercept), *terms)
    return when(model.isNotNull(), text)
