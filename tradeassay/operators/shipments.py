"""Analyse deal-to-shipment delays. Long delays suggest rerouting, storage or phantom shipments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    percentile,
    try_divide,
    upper,
    when,
)

from tradeassay.config import ShipmentDelayConfig
from tradeassay.functions.columns import (
    all_not_null,
    map_lookup,
    seconds_between,
    total,
)
from tradeassay.operators.additive_model import fit_two_factors
from tradeassay.scaling.skew import attach

ROUTE_KEYS = ("origin", "destination")
GRADE_COLUMNS = (
    "actual_delay_days",
    "expected_delay_days",
    "delay_deviation",
    "risk_level",
    "risk_score",
    "flag",
    "is_anomaly",
)

# Risk level -> (risk score, flag message), ordered from shortest to longest delay.
_GRADES = {
    "INVALID": (100, "Shipment before deal date - impossible"),
    "LOW": (10, "Fast shipping - verify air freight or nearby origin"),
    "NORMAL": (0, "Within normal range"),
    "MEDIUM": (50, "Slightly delayed - monitor for patterns"),
    "HIGH": (80, "Significant delay - possible rerouting or storage (TBML indicator)"),
    "CRITICAL": (100, "Extreme delay - strong fraud indicator"),
}
_ANOMALY_SCORE_THRESHOLD = 50
_DEFAULT_INCOTERM = "FOB"
_SECONDS_PER_DAY = 86_400
# A residual standard deviation (in days) below this is rounding error from a perfect fit.
_MIN_STDDEV = 1e-6


def delay_days() -> Column:
    """Return the deal-to-shipment delay in 24-hour days, rounded down: an hour early gives -1."""
    seconds = seconds_between(col("deal_at"), col("shipped_at"))
    return floor(seconds / _SECONDS_PER_DAY).cast("int")


def with_expected_delay(
    shipments: DataFrame, settings: ShipmentDelayConfig = ShipmentDelayConfig()
) -> DataFrame:
    """Add the expected delay and its normal range, based on the route and Incoterm."""
    route_columns = (col(name) for name in ROUTE_KEYS)
    base_delay = map_lookup(
        settings.route_days, *route_columns, default=settings.unknown_route_days
    )
    modifier = map_lookup(settings.incoterm_days, col("_term"), default=0)
    expected_delay = col("base_delay_days") + col("incoterm_modifier")
    return (
        shipments.withColumn("_term", upper("incoterm"))
        .withColumns({"base_delay_days": base_delay, "incoterm_modifier": modifier})
        .withColumns(
            {
                "expected_delay_days": expected_delay,
                "normal_min": expected_delay - settings.early_slack,
                "normal_max": expected_delay + settings.late_slack,
            }
        )
        .drop("_term")
    )


def grade_delays(
    shipments: DataFrame, settings: ShipmentDelayConfig = ShipmentDelayConfig()
) -> DataFrame:
    """Add ``GRADE_COLUMNS``. If either timestamp is null, only the expected delay is populated."""
    actual_delay = col("actual_delay_days")
    risk_level = col("risk_level")
    overrun = actual_delay - col("normal_max")
    grade = (
        when(actual_delay < 0, "INVALID")
        .when(actual_delay < col("normal_min"), "LOW")
        .when(overrun <= 0, "NORMAL")
        .when(overrun <= settings.medium_overrun, "MEDIUM")
        .when(overrun <= settings.high_overrun, "HIGH")
        .when(overrun > settings.high_overrun, "CRITICAL")
    )
    scores = {name: score for name, (score, _) in _GRADES.items()}
    messages = {name: message for name, (_, message) in _GRADES.items()}
    return (
        with_expected_delay(shipments, settings)
        .withColumn("actual_delay_days", delay_days())
        .withColumn("delay_deviation", actual_delay - col("expected_delay_days"))
        .withColumn("risk_level", grade)
        .withColumn("risk_score", map_lookup(scores, risk_level, default=None))
        .withColumn("flag", map_lookup(messages, risk_level, default=None))
        .withColumn("is_anomaly", col("risk_score") >= _ANOMALY_SCORE_THRESHOLD)
        .select(*shipments.columns, *GRADE_COLUMNS)
    )


def summarise_routes(graded_shipments: DataFrame) -> DataFrame:
    """Return counts by grade and statistics of the non-negative delays for each route.

    Shipments are pre-aggregated by route and delay in days; the exact median uses those counts.
    """
    risk_level = col("risk_level")
    actual_delay = col("actual_delay_days")
    count = col("shipments")
    delay_counts = graded_shipments.groupBy(*ROUTE_KEYS, "actual_delay_days").agg(
        F.count("*").alias("shipments"),
        count_if(risk_level.isin("HIGH", "CRITICAL")).alias("severe"),
        count_if("is_anomaly").alias("anomalies"),
        F.sum("delay_deviation").alias("deviation"),
    )

    def null_if_invalid(value: Column) -> Column:
        return when(actual_delay >= 0, value)

    mean_deviation = F.sum(null_if_invalid(col("deviation"))) / F.sum(
        null_if_invalid(count)
    )
    return delay_counts.groupBy(*ROUTE_KEYS).agg(
        F.sum(count).alias("shipment_count"),
        total(when(actual_delay.isNotNull(), count)).alias("graded_count"),
        total(when(actual_delay < 0, count)).alias("invalid_count"),
        F.sum("severe").alias("severe_count"),
        F.sum("anomalies").alias("anomaly_count"),
        percentile(null_if_invalid(actual_delay), 0.5, count).alias(
            "median_delay_days"
        ),
        mean_deviation.alias("avg_deviation_days"),
    )


def find_value_mismatches(
    ledger: DataFrame, shipments: DataFrame, tolerance: float = 0.2
) -> DataFrame:
    """Return deals whose total shipped value is outside a relative ``tolerance`` of the invoice.

    Deals without a positive amount, without shipments or with any null cargo value are excluded.
    """
    shipment_totals = shipments.groupBy("transaction_id").agg(
        F.count("*").alias("shipment_count"),
        when(
            F.count("cargo_value_usd") == F.count("*"), F.sum("cargo_value_usd")
        ).alias("shipped_value_usd"),
    )
    invoice_value = col("total_value_usd")
    gap = col("gap")
    return (
        ledger.filter(invoice_value > 0)
        .select("transaction_id", "vendor_id", invoice_value)
        .join(shipment_totals, "transaction_id")
        .withColumn(
            "gap", try_divide(col("shipped_value_usd") - invoice_value, invoice_value)
        )
        .filter(F.abs(gap) > tolerance)
        .withColumn("direction", when(gap > 0, "over").otherwise("under"))
    )


def find_orphan_shipments(shipments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return shipments whose ``transaction_id`` is null or not in the ledger, with a ``reason``."""
    join_key = "transaction_id"
    shipments_with_key = shipments.filter(col(join_key).isNotNull())
    unmatched_ids = (
        shipments_with_key.select(join_key)
        .distinct()
        .join(ledger, join_key, "left_anti")
    )
    unmatched = attach(shipments_with_key, unmatched_ids, [join_key], how="inner")
    reason = when(col(join_key).isNull(), "no_deal_named").otherwise("unknown_deal")
    return (
        shipments.filter(col(join_key).isNull())
        .unionByName(unmatched)
        .withColumn("reason", reason)
    )


def flag_delay_outliers(shipments: DataFrame, zscore_limit: float = 2.5) -> DataFrame:
    """Fit delays as additive route and Incoterm effects, and flag outliers by residual z-score."""
    valid_shipments = (
        shipments.withColumn("delay_days", delay_days())
        .filter(all_not_null(ROUTE_KEYS) & (col("shipped_at") >= col("deal_at")))
        .withColumn("term", coalesce(upper("incoterm"), lit(_DEFAULT_INCOTERM)))
    )
    model = fit_two_factors(valid_shipments, "delay_days", ROUTE_KEYS, "term")
    residual = col("delay_days") - col("fitted")
    zscore = residual / model.sigma if model.sigma >= _MIN_STDDEV else lit(0.0)
    return attach(valid_shipments, model.cells, [*ROUTE_KEYS, "term"]).select(
        "shipment_id",
        "delay_days",
        col("fitted").alias("fitted_days"),
        zscore.alias("residual_z"),
        (F.abs(zscore) > zscore_limit).alias("is_outlier"),
    )
