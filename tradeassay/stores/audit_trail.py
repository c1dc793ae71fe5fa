"""SCD Type 2 history of deals, with each version's validity period and changed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from tradeassay.scaling.staging import checkpointed
from tradeassay.scaling.timelines import Timeline, apply_per_timeline
from tradeassay.sources.schemas import (
    DEAL_SCHEMA,
    DEAL_COLUMNS,
    DEAL_DETAIL_COLUMNS,
    to_ddl,
)
from tradeassay.stores.versioned import VersionedTable

_ID_COLUMN = "transaction_id"
# A deal's ledger row is stored with this line id and a null timestamp, so it sorts first.
_LEDGER_SENTINEL_LINE_ID = -(2**63)
_RECORD_SCHEMA = {**DEAL_SCHEMA, "line_id": "bigint", "received_at": "timestamp_ntz"}
_HISTORY_SCHEMA = {
    "version_no": "int",
    "valid_to": "timestamp_ntz",
    "changed_columns": "array<string>",
}


class AuditTrail:
    """Stores every record of each deal: its ledger row and its valid feed lines.

    A record identical to its predecessor does not create a version. It is still stored, because a
    late-arriving line may fall between the two. Loads can therefore run in any order, and each
    rewrites only the deals for which it has new lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark,
            path,
            to_ddl(_RECORD_SCHEMA | _HISTORY_SCHEMA),
            key=[_ID_COLUMN, "line_id"],
        )

    def open(self, ledger_df: DataFrame) -> None:
        """Store the ledger rows as first versions, unless the trail is already initialized."""
        defaults = {
            "line_id": _LEDGER_SENTINEL_LINE_ID,
            "received_at": None,
            "version_no": 1,
            "valid_to": None,
        }
        defaults["changed_columns"] = []
        dtypes = _RECORD_SCHEMA | _HISTORY_SCHEMA
        default_cols = {
            name: lit(value).cast(dtypes[name]) for name, value in defaults.items()
        }
        initial_versions_df = ledger_df.withColumns(default_cols)
        self.table.replace(initial_versions_df, version=0)

    def apply(self, lines_df: DataFrame) -> None:
        """Ingest valid feed lines, ignoring those that are already stored."""
        new_df = checkpointed(
            lines_df.join(self.table.lookup(lines_df), self.table.key, "left_anti")
        )
        if not new_df.isEmpty():
            existing_df = self.table.lookup(new_df, by=[_ID_COLUMN]).select(
                *_RECORD_SCHEMA
            )
            self.table.add(
                apply_per_timeline(
                    checkpointed(existing_df.unionByName(new_df)),
                    _ID_COLUMN,
                    _with_history,
                )
            )

    def read(self) -> DataFrame:
        """Return the stored history, one row per deal version."""
        line_id = when(col("line_id") != _LEDGER_SENTINEL_LINE_ID, col("line_id"))
        return (
            self.table.read()
            .filter(col("version_no").isNotNull())
            .select(
                _ID_COLUMN,
                "version_no",
                *DEAL_DETAIL_COLUMNS,
                line_id.alias("source_line_id"),
                col("received_at").alias("valid_from"),
                "valid_to",
                "changed_columns",
            )
        )


def _with_history(statements: DataFrame, timeline: Timeline) -> DataFrame:
    """Add the ``_HISTORY_SCHEMA`` columns.

    Records identical to their predecessor get a null ``version_no`` and ``valid_to``.
    """
    order_by = ["received_at", "line_id"]
    previous = col("previous")
    changed_names = (
        when(previous.isNotNull() & ~col(name).eqNullSafe(previous[name]), name)
        for name in DEAL_DETAIL_COLUMNS
    )
    diff_df = timeline.previous(
        statements, [_ID_COLUMN], [*order_by, *DEAL_DETAIL_COLUMNS]
    ).select(
        *DEAL_COLUMNS,
        *order_by,
        array_compact(array(*changed_names)).alias("changed_columns"),
        previous.isNull().alias("is_first"),
    )
    is_new_version = col("is_first") | (size("changed_columns") > 0)
    numbered_df = timeline.running_sums(
        diff_df.filter(is_new_version), [_ID_COLUMN], order_by, {"down": lit(-1)}
    )
    versions_df = timeline.previous(
        numbered_df, [_ID_COLUMN], ["down", "received_at"]
    ).withColumns(
        {"version_no": (-col("down")).cast("int"), "valid_to": previous.received_at}
    )
    return versions_df.unionByName(
        diff_df.filter(~is_new_version), allowMissingColumns=True
    )
