"""Standard transaction monitoring reports and the flag view for compliance reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    unix_date,
    when,
)

from tradeassay.config import SANCTIONED_COUNTRIES, MonitoringConfig
from tradeassay.functions.columns import (
    all_not_null,
    with_pushdown_barrier,
    flag,
    to_cents,
    total,
)
from tradeassay.functions.rules import (
    amount_within,
    country_in,
    country_mentions,
    price_deviation,
)

_VENDOR_KEYS = ("vendor_id", "vendor_country")


def compute_sanction_exposure(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Aggregate sanctioned and proxy deals by raw country name, highest total value first."""
    return (
        ledger.filter(
            country_mentions(settings.proxy_word) | country_in(settings.embargoed)
        )
        .groupBy("vendor_country")
        .agg(
            count("*").alias("total_transactions"),
            to_cents(F.sum("total_value_usd")).alias("total_volume_usd"),
            to_cents(avg("total_value_usd")).alias("avg_txn_value"),
        )
        .orderBy(desc("total_volume_usd"), "vendor_country")
    )


def find_misspelt_sanctioned_countries(
    ledger: DataFrame, sanctioned: Sequence[str] = SANCTIONED_COUNTRIES
) -> DataFrame:
    """Return deal count and value per sanctioned country spelling that an exact match misses.

    Spellings are matched to sanctioned names ignoring case and non-letter characters.
    """
    spellings = (
        ledger.filter(~country_in(sanctioned))
        .groupBy("vendor_country")
        .agg(
            count("*").alias("txn_count"),
            total("total_value_usd").alias("total_value_usd"),
        )
        .withColumn(
            "letters", with_pushdown_barrier(_normalise_name(col("vendor_country")))
        )
    )
    matches = (
        when(col("letters") == _normalise_name(lit(name)), name) for name in sanctioned
    )
    return (
        spellings.withColumn("sanctioned_country", coalesce(*matches, lit(None)))
        .filter(col("sanctioned_country").isNotNull())
        .select("vendor_country", "sanctioned_country", "txn_count", "total_value_usd")
    )


def find_structuring_vendors(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Return the vendors with the most deals just under the reporting threshold."""
    vendors = (
        ledger.filter(
            col("vendor_id").isNotNull() & amount_within(settings.structuring_band)
        )
        .groupBy(*_VENDOR_KEYS)
        .agg(
            count("*").alias("structured_txn_count"),
            to_cents(F.sum("total_value_usd")).alias("total_structured_usd"),
            F.min("txn_date").alias("first_txn_date"),
            F.max("txn_date").alias("last_txn_date"),
        )
        .filter(col("structured_txn_count") >= settings.min_structured_deals)
    )
    return _select_top_vendors(vendors, "structured_txn_count", settings)


def summarise_price_deviations(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Summarise deviations from spot price per commodity, by descending high-deviation count."""
    deviation = price_deviation()
    return (
        ledger.groupBy("commodity")
        .agg(
            count("*").alias("txn_count"),
            to_cents(avg("unit_price_usd")).alias("avg_unit_price"),
            to_cents(avg("market_spot_price")).alias("avg_spot_price"),
            to_cents(100 * avg(deviation)).alias("avg_price_dev_pct"),
            F.sum(flag(deviation > settings.price_deviation)).alias(
                "high_deviation_count"
            ),
        )
        .orderBy(desc("high_deviation_count"), asc_nulls_last("commodity"))
    )


def find_velocity_spikes(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Return the top vendors by deals on days when their rolling count meets the spike threshold."""
    vendors = (
        _find_spike_days(ledger, settings.spike_days, settings.spike_deals)
        .groupBy(*_VENDOR_KEYS)
        .agg(
            F.sum("deals").alias("high_velocity_events"),
            F.max("pace").alias("max_txns_in_7_days"),
        )
    )
    return _select_top_vendors(vendors, "high_velocity_events", settings)


def find_same_day_spikes(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Return the top vendors by deals on days when their daily count meets the spike threshold."""
    vendors = (
        _find_spike_days(ledger, 0, settings.spike_deals)
        .groupBy(*_VENDOR_KEYS)
        .agg(
            F.sum("deals").alias("spike_events"),
            count("*").alias("spike_days"),
            F.max("pace").alias("max_txns_in_day"),
        )
    )
    return _select_top_vendors(vendors, "spike_events", settings)


def compliance_flags(
    ledger: DataFrame, settings: MonitoringConfig = MonitoringConfig()
) -> DataFrame:
    """Return every deal with its sanction, structuring and price deviation flags."""
    return ledger.select(
        "transaction_id",
        "txn_date",
        "vendor_id",
        "vendor_country",
        "commodity",
        "total_value_usd",
        "payment_method",
        flag(country_mentions(settings.proxy_word)).alias("flag_sanction"),
        flag(amount_within(settings.structuring_band)).alias("flag_smurfing"),
        flag(price_deviation() > settings.price_deviation).alias("flag_price_dev"),
    )


def count_flags(flags: DataFrame) -> DataFrame:
    """Summarise ``compliance_flags`` as one row with the total row count and a count per flag."""
    return flags.agg(
        count("*").alias("view_rows"),
        total("flag_sanction").alias("sanction_flags"),
        total("flag_smurfing").alias("smurfing_flags"),
        total("flag_price_dev").alias("price_dev_flags"),
    )


def _normalise_name(name: Column) -> Column:
    return lower(regexp_replace(name, r"\P{L}", ""))


def _find_spike_days(
    ledger: DataFrame, lookback_days: int, min_deals: int
) -> DataFrame:
    """Count deals per vendor, country and day where the vendor-wide rolling count meets ``min_deals``.

    Pre-aggregating by day keeps window partitions from growing with deal count. The rolling count
    (``pace``) is a difference of two cumulative sums, since Spark re-sums a sliding frame per row.
    """
    vendor_window = Window.partitionBy("vendor_id").orderBy("day")

    def cumulative_deal_count(offset_days: int) -> Column:
        cumulative_window = vendor_window.rangeBetween(
            Window.unboundedPreceding, -offset_days
        )
        return coalesce(F.sum("deals").over(cumulative_window), lit(0))

    return (
        ledger.filter(all_not_null(["vendor_id", "txn_date"]))
        .groupBy(*_VENDOR_KEYS, unix_date("txn_date").alias("day"))
        .agg(count("*").alias("deals"))
        .withColumn(
            "pace", cumulative_deal_count(0) - cumulative_deal_count(lookback_days + 1)
        )
        .filter(col("pace") >= min_deals)
    )


def _select_top_vendors(
    vendors: DataFrame, metric_col: str, settings: MonitoringConfig
) -> DataFrame:
    sort_order = [desc(metric_col), *(asc_nulls_last(name) for name in _VENDOR_KEYS)]
    return vendors.orderBy(*sort_order).limit(settings.top_vendors)
