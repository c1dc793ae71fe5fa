"""Per-vendor totals, updated incrementally from new deals and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from tradeassay.functions.columns import (
    AMOUNT_DECIMAL_TYPE,
    decimal_amount,
    holds,
    overflow_amount,
)
from tradeassay.operators.feed import LINE_ORDER
from tradeassay.scaling.skew import attach, filter_by_keys
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.schemas import to_ddl
from tradeassay.stores.versioned import VersionedTable

_JOURNAL_SCHEMA = (
    "transaction_id string, received_at timestamp_ntz, line_id bigint, vendor_id string, "
    "txn_date date, total_value_usd double, volume_mt double, sign int"
)
_SUMS_SCHEMA = {
    "txn_count": "bigint",
    "value": AMOUNT_DECIMAL_TYPE,
    "outsized_value": "double",
    "volume": AMOUNT_DECIMAL_TYPE,
    "outsized_volume": "double",
}
_TOTALS_SCHEMA = to_ddl(
    {"vendor_id": "string", **_SUMS_SCHEMA, "first_date": "date", "last_date": "date"}
)
_DAILY_COUNTS_SCHEMA = "vendor_id string, txn_date date, deals bigint"
# The ordering columns come first, so the max of this struct is a deal's latest entry.
_JOURNAL_INPUT_COLUMNS = (
    *LINE_ORDER,
    "vendor_id",
    "txn_date",
    "total_value_usd",
    "volume_mt",
)


class VendorTotals:
    """Count, value, volume and date range per vendor, maintained from an append-only journal.

    The journal records one entry for each version of a deal and one reversal for the version it
    replaces. Only new journal entries are applied to the totals. Sums use decimals, so reversals
    cancel exactly. Lines that are not newer than the recorded version are ignored, so deliveries
    may be duplicated or arrive out of order. Net counts per vendor and day are also stored, so
    first and last dates can be recomputed without scanning the journal.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.journal = VersionedTable(spark, f"{path}/journal", _JOURNAL_SCHEMA)
        self.totals = VersionedTable(spark, f"{path}/totals", _TOTALS_SCHEMA)
        self.days = VersionedTable(spark, f"{path}/vendor_days", _DAILY_COUNTS_SCHEMA)

    def open(self, ledger: DataFrame) -> None:
        """Initialize the tables from the starting ledger. A no-op if already initialized."""
        schema = self.journal.schema
        null_order_columns = {
            name: lit(None).cast(schema[name].dataType) for name in LINE_ORDER
        }
        self.journal.replace(
            ledger.withColumns({**null_order_columns, "sign": lit(1)}), version=0
        )
        initial_entries = self.journal.read(version=0)
        run_concurrently(
            ledger.sparkSession,
            lambda: self.days.replace(
                _compute_daily_count_deltas(initial_entries), version=0
            ),
            lambda: self.totals.replace(
                _summed(_compute_total_deltas(initial_entries)), version=0
            ),
        )

    def apply(self, lines: DataFrame) -> None:
        """Record valid feed lines in the journal and update the stored totals."""
        self.journal.add(self._entries_for(lines))
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the stored totals for vendors with at least one deal."""
        return self.totals.read().selectExpr(
            "vendor_id",
            "txn_count",
            "double(value) + outsized_value AS total_value_usd",
            "double(volume) + outsized_volume AS total_volume_mt",
            "first_date",
            "last_date",
        )

    def _entries_for(self, lines: DataFrame) -> DataFrame:
        """Return an entry for each new or updated deal, plus a reversal of any previous version."""
        existing_entries = self.journal.read().filter(col("sign") > 0)
        reversals = filter_by_keys(
            existing_entries, lines, ["transaction_id"]
        ).withColumn("sign", lit(-1))
        new_entries = lines.select(
            "transaction_id", *_JOURNAL_INPUT_COLUMNS, lit(1).alias("sign")
        )

        def get_latest_entry(sign: int) -> Column:
            return F.max(
                when(col("sign") == sign, struct(*_JOURNAL_INPUT_COLUMNS, "sign"))
            )

        def get_sort_key(entry_column: str) -> Column:
            return struct(*(f"{entry_column}.{name}" for name in LINE_ORDER))

        return (
            reversals.unionByName(new_entries)
            .groupBy("transaction_id")
            .agg(get_latest_entry(-1).alias("old"), get_latest_entry(1).alias("new"))
            .filter(col("old").isNull() | (get_sort_key("new") > get_sort_key("old")))
            .select("transaction_id", inline(array("old", "new")))
            .filter(col("sign").isNotNull())
        )

    def _catch_up(self) -> None:
        """Apply all pending journal entries to the totals, including any from an interrupted run."""
        deltas = _compute_total_deltas(
            self.journal.read_changes(after=self.totals.version)
        )
        merged_totals = _summed(
            deltas.unionByName(self.totals.read(), allowMissingColumns=True)
        )
        daily_deltas = _compute_daily_count_deltas(
            self.journal.read_changes(after=self.days.version)
        )
        staged, _ = run_concurrently(
            deltas.sparkSession,
            lambda: materialize(
                merged_totals.filter("txn_count > 0"),
                doubtful=count_if("dates_in_doubt"),
            ),
            lambda: self.days.add(daily_deltas, version=self.journal.version),
        )
        updated_totals = (
            self._with_dates_checked(staged)
            if staged.figures["doubtful"]
            else staged.frame
        )
        self.totals.replace(updated_totals, version=self.journal.version)

    def _with_dates_checked(self, totals: Staged) -> DataFrame:
        """Recompute first and last dates affected by a reversal, as min and max are not invertible."""
        needs_recompute = col("dates_in_doubt")
        affected_vendors = totals.narrowed(
            lambda df: df.filter(needs_recompute).select("vendor_id")
        )
        date_ranges = (
            self.days.read()
            .transform(attach, affected_vendors, ["vendor_id"], how="inner")
            .groupBy("vendor_id", "txn_date")
            .agg(F.sum("deals").alias("deals"))
            .filter(col("deals") > 0)
            .groupBy("vendor_id")
            .agg(F.min("txn_date").alias("earliest"), F.max("txn_date").alias("latest"))
        )
        corrected_dates = {
            "first_date": when(needs_recompute, col("earliest")).otherwise(
                col("first_date")
            ),
            "last_date": when(needs_recompute, col("latest")).otherwise(
                col("last_date")
            ),
        }
        return totals.frame.join(date_ranges, "vendor_id", "left").withColumns(
            corrected_dates
        )


def _compute_daily_count_deltas(entries: DataFrame) -> DataFrame:
    """Return the net change in deal count per vendor and day."""
    counts = entries.groupBy("vendor_id", "txn_date").agg(F.sum("sign").alias("deals"))
    return counts.filter("deals != 0").dropna()


def _compute_total_deltas(entries: DataFrame) -> DataFrame:
    """Convert each journal entry into a signed delta to its vendor's totals."""
    is_addition = col("sign") > 0
    value, volume = (
        col("sign") * col(name) for name in ("total_value_usd", "volume_mt")
    )
    return entries.filter(col("vendor_id").isNotNull()).select(
        "vendor_id",
        col("sign").cast("bigint").alias("txn_count"),
        decimal_amount(value).alias("value"),
        overflow_amount(value).alias("outsized_value"),
        decimal_amount(volume).alias("volume"),
        overflow_amount(volume).alias("outsized_volume"),
        when(is_addition, col("txn_date")).alias("first_date"),
        when(is_addition, col("txn_date")).alias("last_date"),
        when(~is_addition, col("txn_date")).alias("reversed_date"),
    )


def _summed(deltas: DataFrame) -> DataFrame:
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    is_boundary_reversed = (F.min("reversed_date") <= first_date) | (
        F.max("reversed_date") >= last_date
    )
    return deltas.groupBy("vendor_id").agg(
        *(F.sum(name).alias(name) for name in _SUMS_SCHEMA),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        holds(is_boundary_reversed).alias("dates_in_doubt"),
    )
