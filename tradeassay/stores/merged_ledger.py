"""The ledger with all delivered new deals and corrections merged in."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from tradeassay.scaling.skew import filter_by_keys
from tradeassay.scaling.staging import checkpointed
from tradeassay.sources.schemas import (
    DEAL_SCHEMA,
    DEAL_DETAIL_COLUMNS,
    GROUND_TRUTH_COLUMN,
    TABLE_SCHEMAS,
    to_ddl,
)
from tradeassay.stores.versioned import VersionedTable

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


class MergedLedger:
    """A stored ledger that supports upserts of new deals and corrections.

    ``change_kind`` records how a row differs from the initial load. A merge writes only changed
    rows and is atomic: a failure leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        original_type = f"struct<{to_ddl({name: DEAL_SCHEMA[name] for name in DEAL_DETAIL_COLUMNS})}>"
        schema = to_ddl(
            {
                **TABLE_SCHEMAS["ledger"],
                "change_kind": "string",
                "original": original_type,
            }
        )
        self.table = VersionedTable(spark, path, schema, key=["transaction_id"])

    @property
    def is_loaded(self) -> bool:
        """Whether an initial ledger has been loaded."""
        return self.table.version >= 0

    def load(self, ledger_df: DataFrame, deals_df: DataFrame | None = None) -> None:
        """Overwrite the table with the ledger. If given, upsert ``deals_df`` in the same write."""
        null_original = lit(None).cast(self.table.schema["original"].dataType)
        snapshot_df = ledger_df.withColumns(
            {"change_kind": lit(UNCHANGED), "original": null_original}
        )
        if deals_df is not None:
            changes_df = checkpointed(
                _get_changed_rows(
                    deals_df, filter_by_keys(snapshot_df, deals_df, self.table.key)
                )
            )
            unchanged_df = snapshot_df.join(changes_df, "transaction_id", "left_anti")
            snapshot_df = unchanged_df.unionByName(
                changes_df.select(snapshot_df.columns)
            )
        self.table.replace(snapshot_df)

    def merge(self, deals_df: DataFrame) -> None:
        """Upsert deals by transaction id, preserving existing labels. Ids must be unique."""
        self.table.add(_get_changed_rows(deals_df, self.table.lookup(deals_df)))

    def read(self) -> DataFrame:
        """Return the current ledger with its ``change_kind`` column."""
        return self.table.read().drop("original")


def _get_changed_rows(deals_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows to upsert: deals that are new or differ from their stored rows."""
    details = struct(*DEAL_DETAIL_COLUMNS)
    original = col("original")
    initial_details = when(col("change_kind") == UNCHANGED, details).otherwise(original)
    existing_df = stored_df.select(
        "transaction_id",
        GROUND_TRUTH_COLUMN,
        details.alias("stored"),
        initial_details.alias("original"),
    )
    change_kind = (
        when(original.isNull(), INSERTED)
        .when(details.eqNullSafe(original), UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        deals_df.join(existing_df, "transaction_id", "left")
        .filter(~details.eqNullSafe(col("stored")))
        .withColumn("change_kind", change_kind)
    )
