"""Validation of raw CSV feed lines and deduplication to the latest version of each deal."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    size,
    struct,
    trim,
    when,
)

from tradeassay.functions.columns import with_pushdown_barrier
from tradeassay.functions.parsing import (
    csv_fields,
    field_text,
    parse_date,
    parse_decimal,
)
from tradeassay.scaling.ranking import latest
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.sources.schemas import DEAL_SCHEMA, DEAL_COLUMNS

SKIPPED = "skipped"
REJECTED = "rejected"
VALID = "valid"
# Sort order for deduplication: the last line for each deal is kept.
LINE_ORDER = ("received_at", "line_id")
QUARANTINE_COLUMNS = ("line_id", "file_name", "reason", "bad_column", "csv_line")

# Maps each data type that can fail to parse to its parser and rejection reason.
_TYPE_PARSERS = {
    "date": (parse_date, "bad_date"),
    "double": (parse_decimal, "bad_number"),
}


def classify_lines(feed: DataFrame) -> DataFrame:
    """Add the typed deal columns, ``status``, and for rejected lines ``reason`` and ``bad_column``.

    Blank lines and headers are skipped. A line is valid if it is correctly quoted and has all ten
    fields, a valid date and finite numbers. Supports both batch and streaming DataFrames.
    """
    line, fields = col("csv_line"), col("_fields")
    raw_cols = {
        name: field_text(get(fields, idx)) for idx, name in enumerate(DEAL_COLUMNS)
    }
    typed_cols = [
        (
            _TYPE_PARSERS[dtype][0](col(name)).alias(name)
            if dtype in _TYPE_PARSERS
            else col(name)
        )
        for name, dtype in DEAL_SCHEMA.items()
    ]
    missing_col = _first_matching_name({name: col(name) == "" for name in DEAL_COLUMNS})
    is_malformed = fields.isNull() | (size(fields) != len(DEAL_COLUMNS))
    record = struct(
        *typed_cols, missing_col.alias("_missing"), is_malformed.alias("_malformed")
    )
    parsed_df = (
        feed.withColumn("_fields", with_pushdown_barrier(csv_fields(line)))
        .withColumns(raw_cols)
        .withColumn("_record", with_pushdown_barrier(record))
        .select(*feed.columns, "_record.*")
    )

    error = when(col("_malformed"), _fault("malformed", None))
    error = error.when(
        col("_missing").isNotNull(), _fault("missing_value", col("_missing"))
    )
    for name, dtype in DEAL_SCHEMA.items():
        if dtype in _TYPE_PARSERS:
            error = error.when(
                col(name).isNull(), _fault(_TYPE_PARSERS[dtype][1], name)
            )
    is_skipped = (
        line.isNull() | (trim(line) == "") | line.startswith(f"{DEAL_COLUMNS[0]},")
    )
    status = (
        when(is_skipped, SKIPPED)
        .when(col("_fault").isNull(), VALID)
        .otherwise(REJECTED)
    )
    return parsed_df.withColumn("_fault", when(~is_skipped, error)).select(
        *feed.columns, *DEAL_COLUMNS, status.alias("status"), "_fault.*"
    )


def stage_classified_lines(feed: DataFrame) -> Staged:
    """Classify and materialize a batch with status counts. Only rejected lines keep ``csv_line``."""
    status = col("status")
    classified_df = classify_lines(feed).withColumn(
        "csv_line", when(status == REJECTED, col("csv_line"))
    )
    status_counts = {
        name: count_if(status == name) for name in (SKIPPED, REJECTED, VALID)
    }
    return materialize(classified_df, sized=False, **status_counts)


def valid_lines(classified_df: DataFrame) -> DataFrame:
    """Return the deal columns and ordering columns of each valid line."""
    return classified_df.filter(col("status") == VALID).select(
        *DEAL_COLUMNS, *LINE_ORDER
    )


def current_deals(classified_df: DataFrame) -> DataFrame:
    """Return the latest valid line per transaction id. Rejected lines never supersede valid ones."""
    return latest(valid_lines(classified_df), ["transaction_id"], LINE_ORDER)


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reasons."""
    return classified_df.filter(col("status") == REJECTED).select(*QUARANTINE_COLUMNS)


def get_superseded_lines(classified_df: DataFrame) -> DataFrame:
    """Return the valid lines superseded by a later line for the same deal."""
    valid_df = classified_df.filter(col("status") == VALID)
    latest_ids_df = (
        valid_df.groupBy("transaction_id")
        .agg(
            count("*").alias("lines"),
            F.max(struct(*LINE_ORDER)).line_id.alias("winner"),
        )
        .filter(col("lines") > 1)
    )
    return (
        attach(valid_df, latest_ids_df, ["transaction_id"], how="inner")
        .filter(col("line_id") != col("winner"))
        .withColumn("reason", lit("superseded"))
        .select(*QUARANTINE_COLUMNS)
    )


def _first_matching_name(conditions: Mapping[str, Column]) -> Column:
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def _fault(reason: str, column: Column | str | None) -> Column:
    return struct(
        lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
    )
