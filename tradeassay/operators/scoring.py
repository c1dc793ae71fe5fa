"""Combine six detectors into one suspicion index per transaction.

The detectors depend only on the raw ledger. The three vendor-level detectors share one results
table, the two commodity-level detectors share one model table, and each table is joined to the
ledger once.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tradeassay.config import (
    SUSPICION_THRESHOLD,
    SUSPICIOUS,
    DetectorConfig,
    ScreeningConfig,
    DetectorWeights,
)
from tradeassay.functions.columns import (
    sum_columns,
    with_pushdown_barrier,
    flag,
    round_half_even,
)
from tradeassay.functions.rules import country_in, jurisdiction_risk, suspicion_label
from tradeassay.operators import benford, outliers, pricing, vendor_activity
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.schemas import DEAL_COLUMNS

SCREENING_COLUMNS = ("ofac_flag", "jurisdiction_risk")
VENDOR_COLUMNS = (
    *benford.BENFORD_COLUMNS,
    *vendor_activity.SMURF_COLUMNS,
    *vendor_activity.VELOCITY_COLUMNS,
)
DETECTOR_COLUMNS = (
    *SCREENING_COLUMNS,
    *pricing.PRICE_COLUMNS,
    *VENDOR_COLUMNS,
    *outliers.OUTLIER_COLUMNS,
)
SCORED_COLUMNS = (
    *DEAL_COLUMNS,
    *DETECTOR_COLUMNS,
    "suspicion_index",
    "suspicious_label",
)
# Flag column for each detector, keyed by its field name in ``DetectorWeights``.
DETECTOR_FLAGS = {
    "jurisdiction": "ofac_flag",
    "pricing": "price_anomaly",
    "benford": "benford_anomaly",
    "smurfing": "smurf_anomaly",
    "velocity": "velocity_anomaly",
    "statistical": "statistical_outlier",
}

# The pricing signal saturates at this many standard deviations from the fair price.
_PRICE_ZSCORE_CAP = 5.0


def screen_jurisdictions(
    deals: DataFrame, settings: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Add ``SCREENING_COLUMNS``: the sanctions flag and risk score of the vendor's country."""
    return deals.withColumns(
        {
            "ofac_flag": flag(country_in(settings.sanctioned)),
            "jurisdiction_risk": jurisdiction_risk(settings),
        }
    )


def vendor_results(
    ledger: DataFrame, settings: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Return Benford, structuring and velocity results per vendor, with scores to 4 decimals."""
    digit_counts = (F.sum(name).alias(name) for name in benford.DIGIT_COUNT_COLUMNS)
    by_vendor = vendor_days(ledger, settings).groupBy("vendor_id")
    vendor_stats = by_vendor.agg(*digit_counts, *vendor_activity.activity_aggregates())
    return with_vendor_scores(vendor_stats, settings).select(
        "vendor_id", *VENDOR_COLUMNS
    )


def vendor_days(ledger: DataFrame, settings: DetectorConfig) -> DataFrame:
    """Aggregate the inputs of the three vendor detectors per vendor and day in a single pass."""
    aggregates = *benford.digit_aggregates(), *vendor_activity.amount_aggregates(
        settings.smurfing
    )
    daily_stats = vendor_activity.vendor_days(
        ledger.withColumns(benford.digit_variables()), *aggregates
    )
    return vendor_activity.with_trailing_stats(
        daily_stats, settings.smurfing.burst_days
    )


def with_vendor_scores(vendor_stats: DataFrame, settings: DetectorConfig) -> DataFrame:
    """Add ``VENDOR_COLUMNS``, computed from digit counts and activity statistics."""
    score_columns = ("smurf_combined", "velocity_score")
    return (
        vendor_stats.transform(benford.with_benford_test, settings.benford)
        .transform(vendor_activity.with_smurf_scores, settings.smurfing)
        .transform(vendor_activity.with_velocity_scores, settings.velocity)
        .withColumns({name: round_half_even(col(name), 4) for name in score_columns})
    )


def summarise_commodities(ledger: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate the moments for both models by commodity and ``extra_keys`` in a single pass."""
    deals = ledger.withColumns(pricing.price_variables() | outliers.outlier_variables())
    aggregates = *pricing.price_aggregates(), outliers.outlier_aggregate()
    return deals.groupBy("commodity", *extra_keys).agg(*aggregates)


def commodity_models(ledger: DataFrame) -> DataFrame:
    """Fit the fair-price and outlier models for each commodity."""
    return outliers.with_outlier_model(
        pricing.with_price_model(summarise_commodities(ledger))
    )


def stage_commodity_models(models: DataFrame) -> Staged:
    """Materialize ``commodity_models`` and warn about any that could not be fitted."""
    return pricing.stage_and_check_models(
        models, pricing.lacks_price_model() | col("overflowed")
    )


def summarise_commodity_findings(
    ledger: DataFrame, settings: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Return fair-price fit statistics and price anomaly and outlier counts per commodity."""
    models = stage_commodity_models(commodity_models(ledger))
    return (
        attach(ledger, models, ["commodity"], how="inner")
        .transform(outliers.with_outlier_scores, settings.outlier_significance)
        .transform(pricing.with_price_scores, settings.price_zscore_limit)
        .groupBy("commodity")
        .agg(
            count("*").alias("txn_count"),
            F.max("r2").alias("r2"),
            F.max("sigma").alias("sigma"),
            F.sum("price_anomaly").alias("price_anomalies"),
            F.sum("statistical_outlier").alias("statistical_outliers"),
        )
    )


@dataclass(frozen=True)
class FittedDetectors:
    """Vendor results and commodity models fitted on a ledger.

    If they are fitted per period, ``period`` names the additional join key.
    """

    vendors: Staged
    commodities: Staged
    settings: DetectorConfig
    period: tuple[str, ...] = ()

    def apply(self, deals: DataFrame) -> DataFrame:
        """Add ``DETECTOR_COLUMNS``. Null or unknown vendors get zero-risk vendor results."""
        vendor_defaults = dict.fromkeys(VENDOR_COLUMNS, 0) | {"benford_pvalue": 1}
        return (
            deals.transform(attach, self.vendors, ["vendor_id", *self.period])
            .transform(attach, self.commodities, ["commodity", *self.period])
            .fillna(vendor_defaults)
            .transform(outliers.with_outlier_scores, self.settings.outlier_significance)
            .transform(pricing.with_price_scores, self.settings.price_zscore_limit)
            .transform(screen_jurisdictions, self.settings.screening)
            .select(*deals.columns, *DETECTOR_COLUMNS)
        )


def fit_detectors(
    ledger: DataFrame, settings: DetectorConfig = DetectorConfig()
) -> FittedDetectors:
    """Compute vendor results and commodity models for scoring this ledger or later deals."""
    vendors, commodities = run_concurrently(
        ledger.sparkSession,
        lambda: materialize(vendor_results(ledger, settings)),
        lambda: stage_commodity_models(commodity_models(ledger)),
    )
    return FittedDetectors(vendors, commodities, settings)


def run_detectors(
    ledger: DataFrame, settings: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Fit the detectors on the ledger and add ``DETECTOR_COLUMNS`` to the same ledger."""
    return fit_detectors(ledger, settings).apply(ledger)


def detector_signals() -> dict[str, Column]:
    """Return each detector's signal from 0 (no risk) to 1, keyed as in ``DetectorWeights``."""
    price_signal = F.abs("price_zscore") / _PRICE_ZSCORE_CAP
    return {
        "jurisdiction": col("jurisdiction_risk"),
        "pricing": when(price_signal > 1, 1.0).otherwise(price_signal),
        "benford": 1 - col("benford_pvalue"),
        "smurfing": col("smurf_combined"),
        "velocity": col("velocity_score"),
        "statistical": 1 - col("mahalanobis_pvalue"),
    }


def index_terms(
    weights: DetectorWeights, signals: Mapping[str, Column]
) -> dict[str, Column]:
    """Return each detector's weighted contribution to the index, skipping zero weights."""
    return {
        name: 100 * weight * signals[name]
        for name, weight in asdict(weights).items()
        if weight
    }


def suspicion_index(weights: DetectorWeights, signals: Mapping[str, Column]) -> Column:
    """Return the sum of ``index_terms`` rounded to 2 decimals, or null if any term is null."""
    return round_half_even(sum_columns(index_terms(weights, signals).values()), 2)


def is_suspicious() -> Column:
    """Return a predicate matching rows labelled as suspicious."""
    return col("suspicious_label") == SUSPICIOUS


def with_suspicion_index(
    results: DataFrame,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
) -> DataFrame:
    """Set ``suspicion_index`` and ``suspicious_label`` from the ``DETECTOR_COLUMNS``."""
    index = with_pushdown_barrier(suspicion_index(weights, detector_signals()))
    label = suspicion_label(col("suspicion_index") >= threshold)
    return results.withColumn("suspicion_index", index).withColumn(
        "suspicious_label", label
    )


def score(
    ledger: DataFrame,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Add ``DETECTOR_COLUMNS``, ``suspicion_index`` and ``suspicious_label`` to every deal."""
    return with_suspicion_index(run_detectors(ledger, detectors), weights, threshold)
