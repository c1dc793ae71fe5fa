"""Exact and approximate distribution statistics for a ledger's amounts and vendors."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tradeassay.functions.columns import all_not_null, truncate_to_month, total
from tradeassay.scaling.quantiles import estimated_quantiles, exact_quantiles
from tradeassay.scaling.skew import attach
from tradeassay.session import run_concurrently

# The small-amount threshold, the median and the high-amount threshold.
AMOUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p99": 0.99}

# Absorbs floating-point error when comparing an amount with the mean of identical amounts.
_AMOUNT_TOLERANCE = 1e-6
# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def low_value_shares(ledger: DataFrame) -> DataFrame:
    """Return the count and fraction of each vendor's deals that are below its mean amount."""
    deals = ledger.filter(all_not_null(["vendor_id", "total_value_usd"]))
    means_df = deals.groupBy("vendor_id").agg(
        avg("total_value_usd").alias("avg_value_usd")
    )
    low_count = count_if(
        col("total_value_usd") < col("avg_value_usd") - _AMOUNT_TOLERANCE
    )
    return (
        attach(deals, means_df, ["vendor_id"])
        .groupBy("vendor_id")
        .agg(
            count("*").alias("txn_count"),
            F.max("avg_value_usd").alias("avg_value_usd"),
            low_count.alias("low_count"),
            (low_count / count("*")).alias("low_share"),
        )
    )


def compute_quantiles_by_commodity(
    ledger: DataFrame, probabilities: Mapping[str, float] = AMOUNT_QUANTILES
) -> DataFrame:
    """Compute exact amount quantiles: one row per commodity and one overall."""
    return _compute_amount_quantiles(
        ledger, exact_quantiles, probabilities, "commodity", "commodity"
    )


def estimate_quantiles_by_month(
    ledger: DataFrame, probabilities: Mapping[str, float] = AMOUNT_QUANTILES
) -> DataFrame:
    """Compute approximate amount quantiles: one row per month and one overall."""
    deals = ledger.withColumn("txn_month", truncate_to_month("txn_date"))
    return _compute_amount_quantiles(
        deals, estimated_quantiles, probabilities, "month", "txn_month"
    )


def estimate_active_vendors(ledger: DataFrame) -> DataFrame:
    """Count deals and estimate distinct vendors by country and month, by country, and overall.

    HyperLogLog sketches are built once at the finest grain and merged for the rollups.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("vendor_id"), _SKETCH_BITS)
    sketches_df = (
        ledger.filter(all_not_null(["vendor_id", "vendor_country", "txn_date"]))
        .groupBy("vendor_country", truncate_to_month("txn_date").alias("txn_month"))
        .agg(count("*").alias("deals"), sketch.alias("vendors"))
    )
    grouping_sets = {
        "country_month": ["vendor_country", "txn_month"],
        "country": ["vendor_country"],
        "all": [],
    }
    aggs = [
        total("deals").alias("txn_count"),
        hll_sketch_estimate(hll_union_agg("vendors")).alias("vendor_estimate"),
    ]
    return _union_scopes(
        {
            name: sketches_df.groupBy(*cols).agg(*aggs)
            for name, cols in grouping_sets.items()
        }
    )


def _compute_amount_quantiles(
    deals: DataFrame,
    quantile_fn: Callable[..., DataFrame],
    probabilities: Mapping[str, float],
    scope: str,
    group_col: str,
) -> DataFrame:
    grouped_df, overall_df = run_concurrently(
        deals.sparkSession,
        lambda: quantile_fn(deals, "total_value_usd", probabilities, [group_col]),
        lambda: quantile_fn(deals, "total_value_usd", probabilities),
    )
    combined_df = _union_scopes({scope: grouped_df, "all": overall_df})
    return combined_df.withColumnRenamed("value_count", "amount_count")


def _union_scopes(dfs_by_scope: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, tagging each with its ``scope``. The first must have all columns."""
    tagged_dfs = (
        df.select(lit(name).alias("scope"), "*") for name, df in dfs_by_scope.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
