"""Cleaned customs records, deduplicated to the latest version of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeassay.operators.trade_flows import CLEAN_RECORD_TYPES, clean_records
from tradeassay.scaling.ranking import latest
from tradeassay.sources.schemas import to_ddl
from tradeassay.stores.versioned import VersionedTable

_VERSION_SCHEMA = {"record_id": "bigint", "fetched_at": "timestamp_ntz"}


class TradeRecords:
    """A stored table of cleaned records that can merge fetched batches in any order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, path, to_ddl(_VERSION_SCHEMA | CLEAN_RECORD_TYPES), key=["record_id"]
        )

    def merge(self, fetched_df: DataFrame) -> None:
        """Upsert records that are new or more recent than their stored version."""
        latest_df = latest(
            clean_records(fetched_df, list(_VERSION_SCHEMA)),
            ["record_id"],
            ["fetched_at"],
        )
        if self.table.version < 0:
            self.table.replace(latest_df)
            return
        existing_df = self.table.lookup(fetched_df).selectExpr(
            "record_id", "fetched_at AS stored_at"
        )
        is_newer = col("stored_at").isNull() | (col("fetched_at") > col("stored_at"))
        self.table.add(
            latest_df.join(existing_df, "record_id", "left").filter(is_newer)
        )

    def read(self) -> DataFrame:
        """Return the latest stored version of each record."""
        return self.table.read()
