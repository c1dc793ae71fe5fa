"""First-digit test for fabricated amounts, which rarely follow Benford's law."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tradeassay.config import BenfordConfig
from tradeassay.functions.columns import sum_columns, explode_records, flag
from tradeassay.functions.distributions import (
    BENFORD_PROBABILITIES,
    chi2_tail_even,
    leading_digit,
)

BENFORD_COLUMNS = ("benford_chisq", "benford_pvalue", "benford_anomaly")
DIGIT_COUNT_COLUMNS = (
    "n_digits",
    *(f"_observed_{digit}" for digit in BENFORD_PROBABILITIES),
)

_DEGREES_OF_FREEDOM = len(BENFORD_PROBABILITIES) - 1


def digit_variables() -> dict[str, Column]:
    """Return the ``_digit`` expression: the leading digit of each positive amount."""
    return {"_digit": leading_digit(col("total_value_usd"))}


def digit_aggregates() -> list[Column]:
    """Return aggregates that count a vendor's ``digit_variables``, in total and per digit."""
    digit_counts = (
        expr(f"count_if(_digit = {d}) AS _observed_{d}") for d in BENFORD_PROBABILITIES
    )
    return [count("_digit").alias("n_digits"), *digit_counts]


def with_benford_test(vendors: DataFrame, settings: BenfordConfig) -> DataFrame:
    """Add ``BENFORD_COLUMNS`` from ``digit_aggregates``. Vendors with too few amounts pass."""
    chisq = sum_columns(
        _chisq_term(*_observed_and_expected(digit)) for digit in BENFORD_PROBABILITIES
    )
    has_enough_samples = col("n_digits") >= max(settings.min_amounts, 1)
    return (
        vendors.withColumn(
            "benford_chisq", when(has_enough_samples, chisq).otherwise(0.0)
        )
        .withColumn(
            "benford_pvalue", chi2_tail_even(col("benford_chisq"), _DEGREES_OF_FREEDOM)
        )
        .withColumn(
            "benford_anomaly", flag(col("benford_pvalue") < settings.significance)
        )
    )


def run_vendor_benford_tests(
    ledger: DataFrame, settings: BenfordConfig = BenfordConfig()
) -> DataFrame:
    """Run a chi-square test on the leading digits of each vendor's amounts."""
    return _compute_vendor_benford_stats(ledger, settings).select(
        "vendor_id", "n_digits", *BENFORD_COLUMNS
    )


def get_failing_digit_profiles(
    ledger: DataFrame, settings: BenfordConfig = BenfordConfig()
) -> DataFrame:
    """Return one row per failing vendor and digit (1-9), flagging over-represented digits."""
    field_names = ("digit", "observed_count", "expected_count")
    digit_records = explode_records(
        dict(zip(field_names, (d, *_observed_and_expected(d))))
        for d in BENFORD_PROBABILITIES
    )
    observed = col("observed_count")
    expected = col("expected_count")
    return (
        _compute_vendor_benford_stats(ledger, settings)
        .filter(col("benford_anomaly") == 1)
        .select("vendor_id", digit_records)
        .withColumn("chisq_part", _chisq_term(observed, expected))
        .withColumn("over_used", observed > expected)
    )


def _compute_vendor_benford_stats(
    ledger: DataFrame, settings: BenfordConfig
) -> DataFrame:
    deals = ledger.filter(col("vendor_id").isNotNull()).withColumns(digit_variables())
    return with_benford_test(
        deals.groupBy("vendor_id").agg(*digit_aggregates()), settings
    )


def _observed_and_expected(digit: int) -> tuple[Column, Column]:
    return col(f"_observed_{digit}"), col("n_digits") * BENFORD_PROBABILITIES[digit]


def _chisq_term(observed: Column, expected: Column) -> Column:
    return F.pow(observed - expected, 2) / expected
