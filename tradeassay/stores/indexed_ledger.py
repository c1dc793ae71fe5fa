"""A ledger layout optimized for selective reads by date, commodity, country and vendor.

The table is partitioned by quarter. Within a partition, rows are sorted by commodity, country and
vendor, so Parquet min/max statistics prune most row groups and pages. A Bloom filter skips the
remaining row groups that do not contain the requested vendor.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, quarter, year

from tradeassay.functions.columns import date_literal
from tradeassay.sources import storage
from tradeassay.sources.schemas import TABLE_SCHEMAS, to_ddl

# The id comes last so that the range partitioner can split a hot vendor's rows across tasks.
_SORT_ORDER = (
    "txn_quarter",
    "commodity",
    "vendor_country",
    "vendor_id",
    "transaction_id",
)


class IndexedLedger:
    """A stored ledger with lookups by vendor, country, commodity and date range."""

    def __init__(self, spark: SparkSession, path: str):
        schema = to_ddl({**TABLE_SCHEMAS["ledger"], "txn_quarter": "int"})
        self._rows = spark.read.schema(schema).parquet(
            storage.require_path(spark, path)
        )

    @classmethod
    def write(cls, ledger_df: DataFrame, path: str) -> "IndexedLedger":
        """Write the full ledger, overwriting any existing output."""
        (
            ledger_df.withColumn("txn_quarter", _to_quarter_key(col("txn_date")))
            .repartitionByRange(*_SORT_ORDER)
            .sortWithinPartitions(*_SORT_ORDER)
            .write.mode("overwrite")
            .partitionBy("txn_quarter")
            .option("partitionOverwriteMode", "static")
            .option("parquet.bloom.filter.enabled#vendor_id", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .parquet(path)
        )
        return cls(ledger_df.sparkSession, path)

    def by_vendor(self, vendor_id: str) -> DataFrame:
        """Return the deals for the given vendor."""
        return self._matching(col("vendor_id") == vendor_id)

    def by_country(self, country: str) -> DataFrame:
        """Return the deals with vendors in the given country."""
        return self._matching(col("vendor_country") == country)

    def by_commodity(self, commodity: str) -> DataFrame:
        """Return the deals for the given commodity."""
        return self._matching(col("commodity") == commodity)

    def by_dates(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Return the deals between ``start_date`` and ``end_date``, inclusive."""
        start = date_literal(start_date)
        end = date_literal(end_date)
        partition_filter = col("txn_quarter").between(
            _to_quarter_key(start), _to_quarter_key(end)
        )
        return self._matching(partition_filter & col("txn_date").between(start, end))

    def _matching(self, condition: Column) -> DataFrame:
        return self._rows.filter(condition).drop("txn_quarter")


def _to_quarter_key(date_col: Column) -> Column:
    return year(date_col) * 10 + quarter(date_col)
