"""Rule-based baseline: a transaction is suspicious if it triggers at least two of six rules."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tradeassay.config import OPEN_ACCOUNT, BaselineRules
from tradeassay.functions.columns import sum_columns, flag, holds, named, total
from tradeassay.functions.rules import (
    country_in,
    is_multiple_of,
    price_deviation,
    suspicion_label,
)
from tradeassay.operators.scoring import is_suspicious
from tradeassay.scaling.quantiles import estimated_quantiles, exact_quantiles
from tradeassay.scaling.skew import attach

# Rules that do not depend on a threshold computed from the ledger.
FIXED_RULES = (
    "ofac_country_risk",
    "price_deviation_risk",
    "round_number_risk",
    "payment_method_risk",
)
BASELINE_COLUMNS = (
    "ofac_country_risk",
    "price_deviation_risk",
    "high_value_risk",
    "round_number_risk",
    "payment_method_risk",
    "small_transaction",
    "smurfing_risk",
    "suspicion_score",
    "suspicious_label",
)


class AmountThresholds(NamedTuple):
    """Thresholds for small (``<= small``) and high (``> high``) amounts; None without amounts."""

    small: float | None
    high: float | None


def compute_amount_thresholds(
    ledger: DataFrame, settings: BaselineRules = BaselineRules(), *, exact: bool = True
) -> AmountThresholds:
    """Compute the small and high amount quantiles: two passes if exact, one if approximate."""
    quantile_fn = exact_quantiles if exact else estimated_quantiles
    probabilities = {"small": settings.small_quantile, "high": settings.high_quantile}
    thresholds = quantile_fn(ledger, "total_value_usd", probabilities).first()
    return AmountThresholds(thresholds.small, thresholds.high)


def label_by_rules(
    ledger: DataFrame,
    thresholds: AmountThresholds,
    settings: BaselineRules = BaselineRules(),
) -> DataFrame:
    """Add ``BASELINE_COLUMNS``. A rule does not fire if a required input is null."""
    is_small = _is_small(thresholds)
    smurfing_vendors_df = (
        ledger.filter(is_small)
        .groupBy("vendor_id")
        .agg(count("*").alias("_small_deals"))
        .filter(col("_small_deals") >= settings.min_small_deals)
    )
    flags = _row_flags(thresholds, settings)
    flags["smurfing_risk"] = flag(is_small & col("_small_deals").isNotNull())
    suspicious = col("suspicion_score") >= settings.suspicious_from
    return (
        attach(ledger, smurfing_vendors_df, ["vendor_id"])
        .withColumns({**flags, "small_transaction": holds(is_small)})
        .withColumn("suspicion_score", sum_columns(col(name) for name in flags))
        .withColumn("suspicious_label", suspicion_label(suspicious))
        .select(*map(named, ledger.columns), *BASELINE_COLUMNS)
    )


def summarise_baseline_overlap(
    scored_df: DataFrame,
    thresholds: AmountThresholds,
    settings: BaselineRules = BaselineRules(),
) -> DataFrame:
    """Return a one-row summary of the overlap between model-flagged and baseline-flagged deals.

    Only the smurfing rule needs an aggregate: the vendor's count of small deals. To avoid a join,
    each vendor's hits are counted with and without that rule, and the applicable count is selected.
    """
    flags_df = scored_df.select(
        "vendor_id",
        sum_columns(_row_flags(thresholds, settings).values()).alias("points"),
        flag(_is_small(thresholds)).alias("small"),
        flag(is_suspicious()).alias("model"),
    )
    hit = flag(col("points") >= settings.suspicious_from)
    hit_if_smurfing = flag(col("points") + col("small") >= settings.suspicious_from)
    is_smurfing = col("vendor_id").isNotNull() & (
        F.sum("small") >= settings.min_small_deals
    )

    def count_hits(mask: Column) -> Column:
        return when(is_smurfing, F.sum(hit_if_smurfing * mask)).otherwise(
            F.sum(hit * mask)
        )

    vendor_counts_df = flags_df.groupBy("vendor_id").agg(
        count_hits(lit(1)).alias("baseline"),
        count_hits(col("model")).alias("both"),
        F.sum("model").alias("model"),
    )
    baseline = total("baseline")
    model = total("model")
    both = total("both")
    return vendor_counts_df.agg(
        baseline.alias("baseline_flagged"),
        model.alias("model_flagged"),
        both.alias("flagged_by_both"),
        (baseline - both).alias("only_baseline"),
        (model - both).alias("only_model"),
        try_divide(100 * both, baseline).alias("baseline_recall_pct"),
    )


def _is_small(thresholds: AmountThresholds) -> Column:
    return col("total_value_usd") <= lit(thresholds.small)


def _row_flags(
    thresholds: AmountThresholds, settings: BaselineRules
) -> dict[str, Column]:
    amount = col("total_value_usd")
    priced_with_zero_spot = (col("market_spot_price") == 0) & (
        col("unit_price_usd") != 0
    )
    deviates_from_spot = priced_with_zero_spot | (
        price_deviation() > settings.price_deviation
    )
    return {
        "ofac_country_risk": flag(country_in(settings.sanctioned)),
        "price_deviation_risk": flag(deviates_from_spot),
        "high_value_risk": flag(amount > lit(thresholds.high)),
        "round_number_risk": flag(is_multiple_of(amount, settings.round_unit)),
        "payment_method_risk": flag(col("payment_method") == OPEN_ACCOUNT),
    }
