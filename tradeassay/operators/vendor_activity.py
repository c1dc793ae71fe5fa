"""Vendor activity scores for transaction velocity and smurfing (split amounts).

Transactions are pre-aggregated by vendor and date, so each window partition has at most one row per
calendar day regardless of the vendor's transaction volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    first,
    greatest,
    lit,
    max_by,
    nanvl,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from tradeassay.config import SmurfingConfig, VelocityConfig
from tradeassay.functions.columns import clip, flag
from tradeassay.functions.rules import is_just_under_limit

SMURF_COLUMNS = (
    "smurf_cv_score",
    "smurf_burst_score",
    "smurf_threshold_score",
    "smurf_combined",
    "smurf_anomaly",
)
VELOCITY_COLUMNS = ("velocity_score", "velocity_anomaly")

# Scores often equal their threshold exactly; floating-point error must not push them above it.
_ROUNDING_TOLERANCE = 1e-12


def vendor_days(ledger_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``deals`` and ``extra_aggs`` per vendor and date; null dates get zero ``deals``."""
    known_vendor_df = ledger_df.filter(col("vendor_id").isNotNull())
    return known_vendor_df.groupBy("vendor_id", "txn_date").agg(
        count("txn_date").alias("deals"), *extra_aggs
    )


def vendor_day_window() -> WindowSpec:
    """Return a window over ``vendor_days`` rows, partitioned by vendor and ordered by date."""
    return Window.partitionBy("vendor_id").orderBy(unix_date("txn_date"))


def with_trailing_stats(daily_df: DataFrame, burst_days: int) -> DataFrame:
    """Add the rolling count and first daily mean required by ``activity_aggregates``.

    Expects ``vendor_days`` output that includes the ``amount_aggregates``.
    """
    return daily_df.withColumns(
        {
            "burst": F.sum("deals").over(
                vendor_day_window().rangeBetween(-burst_days, 0)
            ),
            "_origin": first("_amount_mean", ignorenulls=True).over(
                vendor_day_window()
            ),
        }
    )


def activity_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return calendar and amount aggregates of a vendor's daily rows, optionally over a window.

    Daily means are shifted by the first daily mean so identical amounts give exactly zero variance.
    """
    amount_count = _apply_window(F.sum("_amounts"), window)

    def weighted_mean(value: Column) -> Column:
        return try_divide(
            _apply_window(F.sum(col("_amounts") * value), window), amount_count
        )

    offset = col("_amount_mean") - col("_origin")
    variance = weighted_mean(F.pow("_amount_spread", 2) + offset * offset) - F.pow(
        weighted_mean(offset), 2
    )
    return [
        *_calendar_aggregates(window),
        amount_count.alias("_amounts"),
        weighted_mean(col("_amount_mean")).alias("_amount_mean"),
        nanvl(sqrt(F.abs(variance)), lit(float("inf"))).alias("_amount_spread"),
        _apply_window(F.sum("_near"), window).alias("_near"),
    ]


def compute_vendor_calendar_stats(
    ledger_df: DataFrame, burst_days: int = SmurfingConfig.burst_days
) -> DataFrame:
    """Compute each vendor's dated transaction count, active days, date span and peak burst.

    A burst window runs from a transaction date to ``burst_days`` later, inclusive at both ends.
    """
    burst_count = F.sum("deals").over(vendor_day_window().rangeBetween(0, burst_days))
    burst_start = max_by("txn_date", struct("burst", -unix_date("txn_date"))).alias(
        "burst_start"
    )
    daily_df = vendor_days(ledger_df).withColumn("burst", burst_count)
    return daily_df.groupBy("vendor_id").agg(*_calendar_aggregates(), burst_start)


def find_burst_peaks(
    ledger_df: DataFrame, burst_days: int = SmurfingConfig.burst_days
) -> DataFrame:
    """Return the peak burst's size and earliest start for each vendor with dated transactions."""
    calendars = compute_vendor_calendar_stats(
        ledger_df.filter(col("txn_date").isNotNull()), burst_days
    )
    return calendars.select("vendor_id", "dated_count", "max_burst", "burst_start")


def with_velocity_scores(calendars: DataFrame, settings: VelocityConfig) -> DataFrame:
    """Add gap statistics and ``VELOCITY_COLUMNS`` to ``compute_vendor_calendar_stats`` output.

    No sort is needed: every transaction after the first of its day has a gap of zero, and the gaps
    sum to the date span.
    """
    txn_count = col("dated_count")
    gap_count = when(txn_count >= max(settings.min_deals, 2), txn_count - 1)
    zero_gap_count = txn_count - col("active_days")
    mean_gap = col("span_days") / gap_count
    is_high_frequency = (mean_gap < settings.busy_gap_days) & (
        txn_count > settings.busy_above_deals
    )
    score = greatest(
        clip(settings.same_day_factor * zero_gap_count / gap_count),
        when(is_high_frequency, settings.busy_score),
    )
    scored_df = calendars.withColumns(
        {
            "zero_gap_share": zero_gap_count / gap_count,
            "mean_gap_days": mean_gap,
            "velocity_score": score,
        }
    )
    return scored_df.withColumn(
        "velocity_anomaly",
        _flag_above_threshold("velocity_score", settings.anomaly_above),
    )


def compute_velocity_scores(
    ledger_df: DataFrame, settings: VelocityConfig = VelocityConfig()
) -> DataFrame:
    """Score each vendor from 0 to 1 on same-day clustering and short gaps between transactions."""
    return with_velocity_scores(
        compute_vendor_calendar_stats(ledger_df), settings
    ).select(
        "vendor_id", "dated_count", "zero_gap_share", "mean_gap_days", *VELOCITY_COLUMNS
    )


def amount_aggregates(settings: SmurfingConfig) -> list[Column]:
    """Return the vendor-day amount aggregates required by ``activity_aggregates``."""
    amount = col("total_value_usd")
    return [
        count(amount).alias("_amounts"),
        avg(amount).alias("_amount_mean"),
        stddev_pop(amount).alias("_amount_spread"),
        F.sum(
            flag(is_just_under_limit(amount, settings.round_limits, settings.near_band))
        ).alias("_near"),
    ]


def with_smurf_scores(vendors: DataFrame, settings: SmurfingConfig) -> DataFrame:
    """Add ``SMURF_COLUMNS`` to a DataFrame that has the ``activity_aggregates`` columns."""
    mean = col("_amount_mean")
    coeff_of_variation = when(mean > 0, col("_amount_spread") / mean).otherwise(1.0)
    burst_range = max(settings.full_burst - settings.ordinary_burst, 0)
    near_limit_cap = greatest(settings.full_near_share * col("_amounts"), lit(1.0))
    component_scores = {
        "smurf_cv_score": clip(1 - coeff_of_variation / settings.natural_variation),
        "smurf_burst_score": clip(
            try_divide(col("max_burst") - settings.ordinary_burst, lit(burst_range))
        ),
        "smurf_threshold_score": clip(col("_near") / near_limit_cap),
    }
    combined_score = (
        settings.uniformity_weight * col("smurf_cv_score")
        + settings.burst_weight * col("smurf_burst_score")
        + settings.near_weight * col("smurf_threshold_score")
    )
    return (
        vendors.withColumns(component_scores)
        .withColumn("smurf_combined", combined_score)
        .withColumn(
            "smurf_anomaly",
            _flag_above_threshold("smurf_combined", settings.anomaly_above),
        )
    )


def compute_smurf_scores(
    ledger_df: DataFrame, settings: SmurfingConfig = SmurfingConfig()
) -> DataFrame:
    """Score vendors from 0 to 1 on uniform amounts, bursts and amounts just under round limits."""
    daily_df = vendor_days(ledger_df, *amount_aggregates(settings))
    daily_df = with_trailing_stats(daily_df, settings.burst_days)
    vendors = daily_df.groupBy("vendor_id").agg(*activity_aggregates())
    return with_smurf_scores(vendors, settings).select("vendor_id", *SMURF_COLUMNS)


def _calendar_aggregates(window: WindowSpec | None = None) -> list[Column]:
    first_date = _apply_window(F.min("txn_date"), window)
    last_date = _apply_window(F.max("txn_date"), window)
    return [
        _apply_window(F.sum("deals"), window).alias("dated_count"),
        _apply_window(count("txn_date"), window).alias("active_days"),
        datediff(last_date, first_date).alias("span_days"),
        _apply_window(F.max("burst"), window).alias("max_burst"),
    ]


def _apply_window(aggregate: Column, window: WindowSpec | None) -> Column:
    return aggregate if window is None else aggregate.over(window)


def _flag_above_threshold(score_col: str, threshold: float) -> Column:
    return flag(col(score_col) > threshold + _ROUNDING_TOLERANCE)
