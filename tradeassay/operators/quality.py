"""Ledger profiling and data quality checks against the declared schema, run before scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
    xxhash64,
)

from tradeassay.config import PAYMENT_METHODS
from tradeassay.functions.columns import explode_records, total
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import checkpointed
from tradeassay.sources.schemas import (
    DEAL_COLUMNS,
    DEAL_DETAIL_COLUMNS,
    DEAL_NUMERIC_COLUMNS,
)


def profile_ledger(ledger: DataFrame) -> DataFrame:
    """Return a one-row profile with the row count, distinct counts, and date and price ranges."""
    return ledger.agg(
        count("*").alias("txn_count"),
        count_distinct("vendor_id").alias("vendor_count"),
        count_distinct("vendor_country").alias("country_count"),
        count_distinct("commodity").alias("commodity_count"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.min("unit_price_usd").alias("min_unit_price"),
        F.max("unit_price_usd").alias("max_unit_price"),
    )


def build_quality_report(ledger: DataFrame) -> DataFrame:
    """Return the failed row count per check and column, including checks with no failures."""
    failure_conditions = {
        ("missing", name): col(name).isNull() for name in DEAL_COLUMNS
    }
    failure_conditions |= {
        ("not_positive", name): col(name) <= 0 for name in DEAL_NUMERIC_COLUMNS
    }
    failure_conditions["outside_domain", "payment_method"] = ~col(
        "payment_method"
    ).isin(*PAYMENT_METHODS)
    row_checks = ledger.select(
        explode_records(
            _build_check_result(check, column, count_if(condition), count("*"))
            for (check, column), condition in failure_conditions.items()
        )
    )
    duplicate_id_check = _count_duplicates(
        ledger, ["transaction_id"], "duplicate_key", "transaction_id"
    )
    duplicate_deal_check = _count_duplicates(
        ledger, DEAL_DETAIL_COLUMNS, "double_booked", "all"
    )
    return row_checks.unionByName(duplicate_id_check).unionByName(duplicate_deal_check)


def with_violation(ledger: DataFrame) -> DataFrame:
    """Add ``violation``, which is null if all ten deal columns are non-null and the id is unique.

    All rows with a duplicate id are flagged, since there is no way to tell which one is correct.
    """
    duplicate_ids = ledger.groupBy("transaction_id").agg(count("*").alias("_copies"))
    duplicate_ids = duplicate_ids.filter(col("_copies") > 1)
    violation = coalesce(
        *(when(col(name).isNull(), f"missing {name}") for name in DEAL_COLUMNS),
        when(col("_copies").isNotNull(), "duplicate transaction_id"),
    )
    joined = attach(ledger, duplicate_ids, ["transaction_id"])
    return joined.select(*ledger.columns, violation.alias("violation"))


def find_duplicate_bookings(ledger: DataFrame) -> DataFrame:
    """Return deals that duplicate one with a lower id, each with the lowest id in its group.

    Only deal hashes are shuffled. The few deals with matching hashes are then compared in full.
    """
    hashed = ledger.withColumn("_hash", xxhash64(*DEAL_DETAIL_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates = attach(hashed, duplicate_hashes, ["_hash"], how="inner")
    deals = checkpointed(
        candidates.select(
            "transaction_id", struct(*DEAL_DETAIL_COLUMNS).alias("details")
        )
    )
    first_bookings = deals.groupBy("details").agg(
        F.min("transaction_id").alias("first_transaction_id"),
        count("*").alias("bookings"),
    )
    return (
        attach(deals, first_bookings, ["details"], how="inner")
        .filter(col("transaction_id") != col("first_transaction_id"))
        .select("transaction_id", "first_transaction_id", "bookings", "details.*")
    )


def _count_duplicates(
    ledger: DataFrame, keys: Sequence[str], check: str, column: str
) -> DataFrame:
    key_counts = ledger.groupBy(*keys).count()
    duplicate_count = total(col("count") - 1)
    return key_counts.select(
        explode_records(
            [_build_check_result(check, column, duplicate_count, total("count"))]
        )
    )


def _build_check_result(
    check: str, column: str, failed_rows: Column, total_rows: Column
) -> dict[str, object]:
    return {
        "check_name": check,
        "column_name": column,
        "failed_rows": failed_rows,
        "total_rows": total_rows,
    }
