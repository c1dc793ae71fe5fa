"""Star schema for the dashboards: a fact table, three dimensions and their measures."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    grouping,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_divide,
    when,
)

from tradeassay.config import HIGH_RISK_COUNTRIES
from tradeassay.functions.columns import (
    all_not_null,
    flag,
    truncate_to_month,
    safe_divide,
    total,
)
from tradeassay.functions.rules import country_in
from tradeassay.operators.scoring import is_suspicious
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import checkpointed, materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.schemas import DEAL_COLUMNS

HIGH_RISK = "High Risk"

# A vendor gets the first category whose lower bound its mean suspicion index exceeds.
_CATEGORY_BOUNDS = {HIGH_RISK: 35.0, "Medium Risk": 20.0, "Low Risk": float("-inf")}
_BOUNDARY_TOLERANCE = 1e-9
# Detector flag column -> fact table column.
_FACT_FLAGS = {
    "ofac_flag": "ofac_sanction_flag",
    "smurf_anomaly": "smurfing_flag",
    "price_anomaly": "price_dev_flag",
    "velocity_anomaly": "velocity_flag",
    "statistical_outlier": "statistical_outlier_flag",
    "benford_anomaly": "benford_flag",
}
# Scored ledger columns required to build the fact table.
FACT_SOURCE_COLUMNS = (
    *DEAL_COLUMNS,
    "suspicion_index",
    "suspicious_label",
    *_FACT_FLAGS,
)
# Dashboard slicer -> the column it filters.
_SLICERS = {"country": "vendor_country", "commodity": "commodity", "month": "txn_month"}
_SUBTOTAL_COLUMNS = (
    "deals",
    "value",
    "suspicious",
    "suspicious_value",
    "sanctioned",
    "scores",
    "scored",
)


def build_fact_table(scored_ledger: DataFrame) -> DataFrame:
    """Return one row per deal with its index and 0/1 flags, using the dashboard column names."""
    return scored_ledger.select(
        *DEAL_COLUMNS,
        col("suspicion_index").alias("usi_score"),
        flag(is_suspicious()).alias("suspicious_flag"),
        *(col(source).alias(target) for source, target in _FACT_FLAGS.items()),
    )


def build_vendor_dimension(
    fact: DataFrame, deals: DataFrame | None = None
) -> DataFrame:
    """Return each vendor's first country by transaction ID, totals, mean index and risk category.

    Aggregating strings forces a sort aggregate, so the country is computed separately from just
    three columns and the totals can use a hash aggregate. Pass the same rows unscored as ``deals``
    to avoid scoring them twice.
    """
    deals = fact if deals is None else deals
    countries = (
        deals.filter(all_not_null(["vendor_id", "vendor_country"]))
        .groupBy("vendor_id")
        .agg(min_by("vendor_country", "transaction_id").alias("vendor_country"))
    )
    totals = (
        fact.filter(col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            count("*").alias("total_txn_count"),
            total("total_value_usd").alias("total_txn_volume_usd"),
            avg("usi_score").alias("avg_usi_score"),
            F.sum("suspicious_flag").alias("high_risk_txn_count"),
        )
        .withColumn("vendor_risk_category", _risk_category(col("avg_usi_score")))
    )
    return countries.join(totals, "vendor_id", "right")


def build_commodity_dimension(deals: DataFrame) -> DataFrame:
    """Return total volume and value, and mean spot and invoiced prices, per commodity."""
    return (
        deals.filter(col("commodity").isNotNull())
        .groupBy("commodity")
        .agg(
            total("volume_mt").alias("total_volume_mt"),
            total("total_value_usd").alias("total_value_usd"),
            avg("market_spot_price").alias("avg_spot_price"),
            avg("unit_price_usd").alias("avg_unit_price"),
        )
    )


def build_country_dimension(
    deals: DataFrame, high_risk_countries: Sequence[str] = HIGH_RISK_COUNTRIES
) -> DataFrame:
    """Return the deal count, total value and sanctions status per country."""
    status = when(country_in(high_risk_countries), "Sanctioned / High Risk")
    return (
        deals.filter(col("vendor_country").isNotNull())
        .groupBy("vendor_country")
        .agg(
            count("*").alias("total_txns"),
            total("total_value_usd").alias("total_value_usd"),
        )
        .withColumn("sanctions_status", status.otherwise("Standard Jurisdiction"))
    )


def build_star_tables(scored_ledger: DataFrame) -> dict[str, DataFrame]:
    """Build the star schema tables from a persisted scored ledger, keyed by export name."""
    fact = build_fact_table(scored_ledger)
    return {
        "fact": fact,
        "dim_vendor": build_vendor_dimension(fact),
        "dim_commodity": build_commodity_dimension(scored_ledger),
        "dim_country": build_country_dimension(scored_ledger),
    }


def compute_headline_measures(fact: DataFrame) -> DataFrame:
    """Return one row with the eight dashboard measures over the whole fact table."""
    vendor_subtotals = _compute_subtotals(fact, ["vendor_id"])
    category = _risk_category(try_divide("scores", "scored"))
    high_risk_vendor_count = count(when(category == HIGH_RISK, col("vendor_id")))
    return vendor_subtotals.agg(*_measures(high_risk_vendor_count))


class DashboardOverview(NamedTuple):
    """Data for the unfiltered dashboard view."""

    measures: DataFrame
    top_countries: DataFrame
    commodity_values: DataFrame


def build_dashboard_overview(
    fact: DataFrame, dim_vendor: DataFrame
) -> DashboardOverview:
    """Build the unfiltered overview from the vendor dimension and one pass over the fact table."""
    subtotals, high_risk_vendor_count = run_concurrently(
        fact.sparkSession,
        lambda: checkpointed(_compute_subtotals(fact, ["vendor_country", "commodity"])),
        dim_vendor.filter(col("vendor_risk_category") == HIGH_RISK).count,
    )
    values = subtotals.withColumnRenamed("value", "total_value_usd")
    measures = subtotals.agg(*_measures(lit(high_risk_vendor_count).cast("bigint")))
    return DashboardOverview(
        measures, top_countries(values), compute_value_shares(values, "commodity")
    )


def build_measure_cube(fact: DataFrame) -> DataFrame:
    """Compute the eight measures for every combination of country, commodity and month filters.

    Only high-risk vendors need a distinct count, so all others are pre-aggregated before the cube
    expands each row into eight grouping sets.
    """
    slicer_columns = list(_SLICERS.values())
    fact_with_month = fact.withColumn("txn_month", truncate_to_month("txn_date"))
    subtotals = checkpointed(
        _compute_subtotals(fact_with_month, ["vendor_id", *slicer_columns])
    )
    high_risk_vendors = _categorise_vendors(subtotals).filter(
        col("vendor_risk_category") == HIGH_RISK
    )
    high_risk_vendor_id = when(
        col("vendor_risk_category").isNotNull(), col("vendor_id")
    )
    active_slicers = (
        when(grouping(column) == 0, name) for name, column in _SLICERS.items()
    )
    cube = (
        attach(subtotals, high_risk_vendors, ["vendor_id"])
        .groupBy(*slicer_columns, high_risk_vendor_id.alias("counted_vendor"))
        .agg(*(F.sum(name).alias(name) for name in _SUBTOTAL_COLUMNS))
        .cube(*slicer_columns)
        .agg(
            concat_ws("+", *active_slicers).alias("slicers"),
            *_measures(count_distinct("counted_vendor")),
        )
    )
    sliced_by = when(col("slicers") == "", "all").otherwise(col("slicers"))
    return cube.select(sliced_by.alias("sliced_by"), "*").drop("slicers")


def compute_risk_breakdown(
    fact: DataFrame, dim_country: DataFrame, dim_commodity: DataFrame
) -> DataFrame:
    """Aggregate deals by vendor risk category, sanctions status and commodity.

    The dimensions are inner-joined, so deals without a match in every dimension are excluded.
    """
    join_keys = ["vendor_id", "vendor_country", "commodity"]
    subtotals, statuses, market_totals = run_concurrently(
        fact.sparkSession,
        lambda: checkpointed(_compute_subtotals(fact, join_keys)),
        lambda: materialize(dim_country.select("vendor_country", "sanctions_status")),
        lambda: materialize(
            dim_commodity.select("commodity", col("total_value_usd").alias("market"))
        ),
    )
    joined = subtotals
    for key, dimension in zip(
        join_keys,
        (_categorise_vendors(subtotals), statuses, market_totals),
        strict=True,
    ):
        joined = attach(joined, dimension, [key], how="inner")
    return joined.groupBy("vendor_risk_category", "sanctions_status", "commodity").agg(
        F.sum("deals").alias("txn_count"),
        count_distinct("vendor_id").alias("vendor_count"),
        F.sum("suspicious").alias("suspicious_count"),
        total("value").alias("total_value_usd"),
        try_divide(100 * total("value"), F.max("market")).alias("commodity_share_pct"),
    )


def compute_value_shares(deals: DataFrame, dimension: str) -> DataFrame:
    """Return each dimension member's total value and its percentage of the grand total."""
    member_totals = deals.groupBy(dimension).agg(
        total("total_value_usd").alias("total_value_usd")
    )
    staged = materialize(member_totals, overall=total("total_value_usd"))
    share = try_divide(100 * col("total_value_usd"), lit(staged.figures["overall"]))
    return staged.frame.filter(col(dimension).isNotNull()).withColumn(
        "share_pct", share
    )


def top_countries(deals: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top countries by traded value, with their rank and share of the total."""
    shares = compute_value_shares(deals, "vendor_country")
    entry = struct((-F.round("total_value_usd", 2)).alias("order"), *shares.columns)
    top_entries = shares.select(entry.alias("entry")).orderBy("entry").limit(top_n)
    ranked = top_entries.select(posexplode(sort_array(collect_list("entry"))))
    return ranked.select((col("pos") + 1).alias("country_rank"), "col.*").drop("order")


def _compute_subtotals(fact: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``_SUBTOTAL_COLUMNS`` per key. They are additive and roll up to any coarser grain."""
    amount = col("total_value_usd")
    return fact.groupBy(*keys).agg(
        count("*").alias("deals"),
        F.sum(amount).alias("value"),
        F.sum("suspicious_flag").alias("suspicious"),
        F.sum(amount * col("suspicious_flag")).alias("suspicious_value"),
        F.sum("ofac_sanction_flag").alias("sanctioned"),
        F.sum("usi_score").alias("scores"),
        count("usi_score").alias("scored"),
    )


def _measures(high_risk_vendor_count: Column) -> list[Column]:
    txn_count = total("deals")
    return [
        total("value").alias("total_volume_usd"),
        txn_count.alias("txn_count"),
        total("suspicious").alias("suspicious_count"),
        total("suspicious_value").alias("suspicious_volume_usd"),
        safe_divide(100 * total("suspicious"), txn_count).alias("suspicious_rate_pct"),
        _mean_score().alias("avg_usi_score"),
        high_risk_vendor_count.alias("high_risk_vendor_count"),
        safe_divide(100 * total("sanctioned"), txn_count).alias(
            "sanctions_hit_rate_pct"
        ),
    ]


def _categorise_vendors(subtotals: DataFrame) -> DataFrame:
    category = _risk_category(_mean_score()).alias("vendor_risk_category")
    return subtotals.groupBy("vendor_id").agg(category)


def _mean_score() -> Column:
    return try_divide(F.sum("scores"), F.sum("scored"))


def _risk_category(mean_index: Column) -> Column:
    bounds = _CATEGORY_BOUNDS.items()
    return coalesce(
        *(
            when(mean_index > bound + _BOUNDARY_TOLERANCE, name)
            for name, bound in bounds
        )
    )
