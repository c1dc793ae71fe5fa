"""Read raw delivered files, and split stored tables into delivery batches by arrival date."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    ltrim,
    percentile,
    posexplode,
    shiftrightunsigned,
    to_date,
    unix_date,
    xxhash64,
)

from tradeassay.functions.parsing import split_csv_records
from tradeassay.sources.schemas import DEAL_COLUMNS

_BYTE_ORDER_MARK = "\ufeff"


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of raw CSV files as the ``ledger_feed`` table, one row per record.

    ``received_at`` is the file's modification time. ``line_id`` is derived from the file path and
    record position, so it is stable across runs. Quoted line breaks make files unsplittable, so one
    task loads each file whole: deliver many small files rather than one multi-gigabyte file.
    """
    files_df = _read_whole_files(spark, folder)
    records = posexplode(split_csv_records(col("content"), len(DEAL_COLUMNS)))
    return files_df.select("file_id", "file_name", "written_at", records).selectExpr(
        "file_id + pos AS line_id",
        "file_name",
        "written_at AS received_at",
        "col AS csv_line",
    )


def read_answer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read saved JSON responses as the ``flow_responses`` table, deriving ids from file paths."""
    files_df = _read_whole_files(spark, folder).drop("file_name")
    return files_df.toDF("response_id", "fetched_at", "payload")


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split the table into up to ``num_batches`` batches of consecutive days, null dates last."""
    return split_at_boundaries(
        df, arrival_col, plan_delivery_splits(df, arrival_col, num_batches)["cuts"]
    )


def plan_delivery_splits(df: DataFrame, arrival_col: str, num_batches: int) -> dict:
    """Return the row count (``rows``) and the epoch days on which new batches start (``cuts``).

    Boundaries are weighted by daily row count, so an outlier date cannot put all rows in one batch.
    """
    daily_counts_df = df.groupBy(unix_date(to_date(arrival_col)).alias("day")).count()
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    end_days, row_count = daily_counts_df.agg(
        percentile("day", quantiles, col("count")), F.sum("count")
    ).first()
    *earlier_end_days, max_day = map(math.floor, end_days or [0])
    return {
        "rows": row_count or 0,
        "cuts": sorted({min(day + 1, max_day) for day in earlier_end_days}),
    }


def split_at_boundaries(
    df: DataFrame, arrival_col: str, cuts: Sequence[int]
) -> list[DataFrame]:
    """Split the table so each epoch day in ``cuts`` starts a new batch. Null dates go last."""
    arrival_time = col(arrival_col)
    batches = []
    is_remaining = lit(True)
    for day in cuts:
        boundary = date_from_unix_date(lit(day))
        batches.append(df.filter(is_remaining & (arrival_time < boundary)))
        is_remaining = arrival_time >= boundary
    return [*batches, df.filter(is_remaining | arrival_time.isNull())]


def _read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    path = col("_metadata.file_path")
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        shiftrightunsigned(xxhash64(path), 2).alias("file_id"),
        path.alias("file_name"),
        _file_modified_at().alias("written_at"),
        ltrim("value", lit(_BYTE_ORDER_MARK)).alias("content"),
    )


def _file_modified_at() -> Column:
    """Return the source file's modification time in UTC, regardless of the session time zone."""
    return expr(
        "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), "
        "TIMESTAMP_NTZ '1970-01-01')"
    )
