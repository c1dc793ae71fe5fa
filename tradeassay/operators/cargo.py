"""Reconciliation of invoices against the cargo on their bills of lading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    when,
    zeroifnull,
)

from tradeassay.functions.columns import total
from tradeassay.scaling.ranking import latest
from tradeassay.scaling.skew import attach

MATCHED = "matched"

# Prevents rounding error from flagging cargo that differs by exactly the allowed amount.
_TOLERANCE_USD = 0.001


def get_latest_lots(bills: DataFrame) -> DataFrame:
    """Return the lots on each bill's latest version. A later version replaces the whole bill."""
    latest_df = latest(bills, ["bill_id"], ["issued_at"])
    return latest_df.select("bill_id", inline(array_compact("cargo")))


def reconcile(
    ledger: DataFrame,
    lots: DataFrame,
    commodities: DataFrame,
    rel_tolerance: float = 0.2,
) -> DataFrame:
    """Compare invoice and cargo values for each deal in either input; report the first failed check.

    Lots are aggregated by deal and bill, then by deal, so deals with very many lots stay cheap.
    """
    cargo_df = (
        lots.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            count("*").alias("lot_count"),
            count_distinct("bill_id").alias("bill_count"),
            total("value_usd").alias("cargo_usd"),
            count("value_usd").alias("valued"),
            F.min("hs_code").alias("lowest_code"),
            F.max("hs_code").alias("highest_code"),
        )
    )
    invoices_df = attach(
        ledger, commodities.select("commodity", "hs_code"), ["commodity"]
    ).selectExpr(
        "transaction_id",
        "total_value_usd AS invoice_usd",
        "hs_code",
        "true AS is_booked",
    )
    invoice_usd = col("invoice_usd")
    hs_code = col("hs_code")
    diff = col("cargo_usd") - invoice_usd
    max_diff = rel_tolerance * invoice_usd + _TOLERANCE_USD
    status = (
        when(col("is_booked").isNull(), "uninvoiced")
        .when(invoice_usd.isNull() | (invoice_usd <= 0), "not_comparable")
        .when(col("lot_count").isNull(), "unshipped")
        .when(
            (col("lowest_code") != hs_code) | (col("highest_code") != hs_code),
            "wrong_goods",
        )
        .when(col("valued") < col("lot_count"), "unvalued")
        .when(diff > max_diff, "over_shipped")
        .when(-diff > max_diff, "under_shipped")
        .otherwise(MATCHED)
    )
    cargo_totals = (
        zeroifnull(name).alias(name)
        for name in ("lot_count", "bill_count", "cargo_usd")
    )
    joined_df = invoices_df.join(cargo_df, "transaction_id", "full")
    return joined_df.select(
        "transaction_id", invoice_usd, *cargo_totals, status.alias("status")
    )
