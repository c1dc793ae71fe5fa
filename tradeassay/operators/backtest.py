"""Walk-forward backtest: each month is scored by detectors fitted on the preceding months.

Models are not refitted from raw deals. The ledger is aggregated by vendor-day and commodity-month,
cumulative sums give a point-in-time snapshot per month, and each deal is joined to its snapshot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lag, try_divide, when

from tradeassay.config import SUSPICION_THRESHOLD, DetectorConfig, DetectorWeights
from tradeassay.functions.columns import truncate_to_month
from tradeassay.functions.moments import pooled_moments
from tradeassay.operators import benford, outliers, pricing, scoring, vendor_activity
from tradeassay.scaling.staging import materialize
from tradeassay.session import run_concurrently

MONTH_COLUMN = "txn_month"


def score_month_by_month(
    ledger: DataFrame,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Add ``txn_month`` to dated deals and score them with detectors fitted on earlier months."""
    dated_df = ledger.filter(col("txn_date").isNotNull()).withColumn(
        MONTH_COLUMN, truncate_to_month("txn_date")
    )
    vendors, commodities = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(_build_vendor_snapshots(dated_df, detectors)),
        lambda: scoring.stage_commodity_models(_build_commodity_snapshots(dated_df)),
    )
    fitted = scoring.FittedDetectors(
        vendors, commodities, detectors, period=(MONTH_COLUMN,)
    )
    return scoring.with_suspicion_index(fitted.apply(dated_df), weights, threshold)


def _build_vendor_snapshots(dated_df: DataFrame, settings: DetectorConfig) -> DataFrame:
    """Score each vendor per month, using only its history before its first deal of that month."""
    day_window = vendor_activity.vendor_day_window()
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    month = truncate_to_month("txn_date")
    history_df = scoring.vendor_days(dated_df, settings).select(
        "vendor_id",
        month.alias(MONTH_COLUMN),
        lag(month).over(day_window).eqNullSafe(month).alias("continues_month"),
        *(
            F.sum(name).over(history_window).alias(name)
            for name in benford.DIGIT_COUNT_COLUMNS
        ),
        *vendor_activity.activity_aggregates(history_window),
    )
    scored_df = scoring.with_vendor_scores(
        history_df.filter("NOT continues_month"), settings
    )
    return scored_df.select("vendor_id", MONTH_COLUMN, *scoring.VENDOR_COLUMNS)


def _build_commodity_snapshots(dated_df: DataFrame) -> DataFrame:
    """Fit each commodity's price and outlier models as of the start of each month it is traded."""
    month_window = Window.partitionBy("commodity").orderBy(MONTH_COLUMN)
    history_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    moment_variables = {
        "price_moments": pricing.price_variables(),
        "shape_moments": outliers.outlier_variables(),
    }
    origin_cols, history_cols = {}, {}
    for name, variables in moment_variables.items():
        moments = col(name)
        origin_col = f"{name}_origin"
        first_means = first(when(moments.n > 0, moments.means), ignorenulls=True)
        origin_cols[origin_col] = first_means.over(month_window)
        history_cols[name] = pooled_moments(
            moments, len(variables), history_window, col(origin_col)
        )
    price_count = col("price_moments.n")
    weighted_sum = F.sum(price_count * col("price_level")).over(history_window)
    history_cols["price_level"] = try_divide(
        weighted_sum, F.sum(price_count).over(history_window)
    )
    monthly_df = scoring.summarise_commodities(dated_df, MONTH_COLUMN).withColumns(
        origin_cols
    )
    history_df = monthly_df.withColumns(history_cols).drop(*origin_cols)
    return outliers.with_outlier_model(pricing.with_price_model(history_df))
