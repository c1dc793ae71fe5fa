"""Each of the six detectors on its own, for looking into why a deal or a vendor scored high."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from tradeassay.config import (
    BenfordConfig,
    DetectorConfig,
    ScreeningConfig,
    SmurfingConfig,
    VelocityConfig,
)
from tradeassay.operators import benford, outliers, pricing, scoring, vendor_activity
from tradeassay.plans.outputs import Outputs
from tradeassay.scaling.staging import materialize
from tradeassay.sources.files import read_table

PRICE_MODELS = "price_models"


def jurisdiction_screen(
    spark: SparkSession, data_dir: str, *, settings: ScreeningConfig = ScreeningConfig()
) -> DataFrame:
    """Screen each deal's country against the sanctions list and assign a risk score from 0 to 1.

    Names are matched exactly; ``sanction_spelling_gaps`` lists the spelling variants this misses.
    """
    deals = read_table(spark, data_dir, "ledger").select(
        "transaction_id", "vendor_country"
    )
    return scoring.screen_jurisdictions(deals, settings)


def price_model_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a fair-price model per commodity and write the models to ``price_models``.

    Price is regressed on spot price, volume and payment method, so that bulk discounts and the cost
    of credit are not mistaken for mispricing.
    """
    fitted = pricing.fit_price_models(read_table(spark, data_dir, "ledger"))
    models = pricing.stage_and_check_models(fitted, pricing.lacks_price_model()).frame
    return Outputs(spark, "price_model_fit", output_dir).table(PRICE_MODELS, models)


def price_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    zscore_limit: float = DetectorConfig.price_zscore_limit,
) -> DataFrame:
    """Flag deals whose unit price deviates strongly from their commodity's fitted fair price.

    Residuals are standardised per commodity, so volatile markets do not produce more flags.
    """
    ledger = read_table(spark, data_dir, "ledger")
    scored = pricing.score_prices(
        ledger, pricing.fit_price_models(ledger), zscore_limit
    )
    return scored.select("transaction_id", "commodity", *pricing.PRICE_COLUMNS)


def fair_price_gap(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.2
) -> DataFrame:
    """Return deals that are over- or under-invoiced relative to the fitted fair price.

    The gap is a fraction of the fair price and indicates how much value may have been transferred.
    """
    ledger = read_table(spark, data_dir, "ledger")
    scored = pricing.score_prices(ledger, pricing.fit_price_models(ledger))
    return pricing.find_mispriced_deals(scored, tolerance)


def benford_vendor_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: BenfordConfig = BenfordConfig(),
) -> DataFrame:
    """Test each vendor's amounts against Benford's law, and report how many vendors fail.

    Genuine amounts start with 1 six times as often as with 9. Fabricated amounts rarely do.
    """
    test_results = materialize(
        benford.run_vendor_benford_tests(
            read_table(spark, data_dir, "ledger"), settings
        ),
        vendors_tested=count_if(col("n_digits") >= settings.min_amounts),
        vendors_flagged=count_if(col("benford_anomaly") == 1),
    )
    Outputs(spark, "benford_vendor_test", output_dir).report(**test_results.figures)
    return test_results.frame


def benford_digit_profile(
    spark: SparkSession, data_dir: str, *, settings: BenfordConfig = BenfordConfig()
) -> DataFrame:
    """Show the over-represented leading digits of each vendor that fails the first-digit test.

    This helps auditors select invoices: excess nines suggest amounts kept just below a threshold.
    """
    return benford.get_failing_digit_profiles(
        read_table(spark, data_dir, "ledger"), settings
    )


def vendor_burst_peak(
    spark: SparkSession, data_dir: str, *, burst_days: int = SmurfingConfig.burst_days
) -> DataFrame:
    """Find each vendor's peak deal count within ``burst_days`` of any of its deals."""
    return vendor_activity.find_burst_peaks(
        read_table(spark, data_dir, "ledger"), burst_days
    )


def vendor_smurf_scores(
    spark: SparkSession, data_dir: str, *, settings: SmurfingConfig = SmurfingConfig()
) -> DataFrame:
    """Score each vendor on uniform amounts, bursts and amounts just below round thresholds.

    These are indicators of smurfing: splitting one large sum into many small ones to avoid notice.
    """
    return vendor_activity.compute_smurf_scores(
        read_table(spark, data_dir, "ledger"), settings
    )


def vendor_velocity_scores(
    spark: SparkSession, data_dir: str, *, settings: VelocityConfig = VelocityConfig()
) -> DataFrame:
    """Score each vendor's velocity from its same-day deals and the mean interval between deals.

    Bulk metal trades take time to arrange, so very high velocity suggests fictitious trades.
    """
    return vendor_activity.compute_velocity_scores(
        read_table(spark, data_dir, "ledger"), settings
    )


def mahalanobis_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    significance: float = DetectorConfig.outlier_significance,
) -> DataFrame:
    """Flag deals that are multivariate outliers in volume, price and value for their commodity.

    This detects deals whose values are typical individually but unusual in combination.
    """
    scored = outliers.score_outliers(
        read_table(spark, data_dir, "ledger"), significance
    )
    return scored.select("transaction_id", "commodity", *outliers.OUTLIER_COLUMNS)


def commodity_detector_summary(
    spark: SparkSession, data_dir: str, *, settings: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Summarise price-model fit, price anomaly count and outlier count per commodity."""
    return scoring.summarise_commodity_findings(
        read_table(spark, data_dir, "ledger"), settings
    )
