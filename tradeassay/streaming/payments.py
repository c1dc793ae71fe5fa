"""Streaming jobs over payment messages, which may be late, out of order or duplicated.

A high-volume entity's payments would not fit in one state row. Jobs that need this history store
messages in a log table instead, and each batch reads back only the entities and days it affects.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    to_date,
    when,
)

from tradeassay.config import Structuring
from tradeassay.functions.columns import flag, hours_interval, total
from tradeassay.operators import transfers
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import checkpointed, materialize
from tradeassay.session import run_concurrently
from tradeassay.stores.day_log import DayLog, to_epoch_day, expand_days
from tradeassay.stores.versioned import VersionedTable
from tradeassay.streaming.job import StreamJob

_ALERTS_SCHEMA = (
    "transfer_id string, entity_id string, made_at timestamp_ntz, previous_transfer_id string, "
    "time_diff_hours double"
)
_PROFILES_SCHEMA = (
    "entity_id string, total_amount double, transaction_count bigint, avg_amount double, "
    "below_threshold_pct double, near_threshold_count bigint, risk_score int, risk_level string, "
    "latest_at timestamp_ntz"
)
_SEEN_TRANSFERS_SCHEMA = "transfer_id string, posted_at timestamp_ntz, batch_id bigint"
_TOTALS_SCHEMA = (
    "activity_date date, channel string, transfer_count bigint, total_amount double, "
    "near_threshold_count bigint, late_count bigint"
)


def rapid_alerts(
    messages: DataFrame, folder: str, settings: Structuring = Structuring()
) -> StreamJob:
    """Upsert an alert for each transfer made shortly after the same entity's previous transfer.

    Time is split into buckets of ``rapid_hours``, so a message can affect alerts only in its own
    bucket and the next, and its predecessor is in the same or the previous bucket. A late message
    can only shorten a gap, so alerts are inserted or updated but never retracted.
    """
    spark = messages.sparkSession
    valid_transfers = transfers.filter_valid_transfers(messages)
    log = DayLog(spark, f"{folder}/log", valid_transfers.schema, "made_at")
    alerts = VersionedTable(
        spark, f"{folder}/alerts", _ALERTS_SCHEMA, key=["transfer_id"]
    )
    bucket = transfers.time_bucket(settings.rapid_hours)
    nearby_buckets = explode(sequence(bucket - 1, bucket + 1))
    padding_days = math.ceil(2 * settings.rapid_hours / 24)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_days = log.append(batch_df)
        if not batch_days:
            return
        history_df = log.read(
            expand_days(batch_days, padding_days, padding_days)
        ).withColumn("slot", bucket)
        affected_keys = batch_df.select(
            "entity_id", nearby_buckets.alias("slot")
        ).distinct()
        nearby_transfers = attach(
            history_df, affected_keys, affected_keys.columns, how="inner"
        )
        alerts.add(
            transfers.compute_transfer_gaps(nearby_transfers, settings).filter(
                "is_rapid"
            ),
            batch_id,
        )

    return StreamJob(
        spark,
        valid_transfers.writeStream.foreachBatch(process_batch),
        folder,
        alerts.read,
    )


def structuring_profiles(
    messages: DataFrame, folder: str, settings: Structuring = Structuring()
) -> StreamJob:
    """Maintain a structuring risk profile per entity. Inactive entities retain their last profile.

    Each profile stores the entity's latest payment time, which determines the days to reread.
    A message older than the lookback window triggers neither a profile update nor a log read.
    """
    spark = messages.sparkSession
    valid_transfers = transfers.filter_valid_transfers(messages)
    log = DayLog(spark, f"{folder}/log", valid_transfers.schema, "made_at")
    profiles = VersionedTable(
        spark, f"{folder}/profiles", _PROFILES_SCHEMA, key=["entity_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not log.append(batch_df):
            return
        affected_entities = materialize(
            batch_df.groupBy("entity_id")
            .agg(F.max("made_at").alias("arrived"))
            .join(profiles.lookup(batch_df), "entity_id", "left")
            .select(
                "entity_id",
                "arrived",
                greatest("arrived", "latest_at").alias("latest_at"),
            )
            .filter(
                col("arrived")
                >= col("latest_at") - hours_interval(settings.lookback_hours)
            ),
            days=collect_set(to_epoch_day("latest_at")),
        )
        days = expand_days(
            affected_entities.figures["days"],
            math.ceil(settings.lookback_hours / 24),
            0,
        )
        if days:
            updated_profiles = transfers.structuring_profiles(
                log.read(days), settings, only=affected_entities.frame
            )
            profiles.add(
                updated_profiles.join(affected_entities.frame, "entity_id"), batch_id
            )

    writer = valid_transfers.writeStream.foreachBatch(process_batch)
    return StreamJob(spark, writer, folder, lambda: profiles.read().drop("latest_at"))


def daily_totals(
    messages: DataFrame,
    folder: str,
    settings: Structuring = Structuring(),
    grace_hours: int = 24,
) -> StreamJob:
    """Maintain payment totals per day and channel, and quarantine late or undated transfers.

    Lateness is based on ``made_at`` and ``posted_at`` rather than processing time, so the totals do
    not depend on arrival order. A duplicate has the same posting time as its original, so each
    batch is deduplicated only against IDs with the same posting dates.
    """
    spark = messages.sparkSession
    seen_log = DayLog(spark, f"{folder}/seen", _SEEN_TRANSFERS_SCHEMA, "posted_at")
    quarantine = VersionedTable(spark, f"{folder}/set_aside", messages.schema)
    totals = VersionedTable(spark, f"{folder}/totals", _TOTALS_SCHEMA)
    is_undated = col("made_at").isNull()
    is_late = col("posted_at") > col("made_at") + hours_interval(grace_hours)
    metrics = {
        "transfer_count": flag(~is_late),
        "total_amount": when(~is_late, col("amount")),
        "near_threshold_count": flag(
            ~is_late & col("amount").between(*settings.near_band)
        ),
        "late_count": flag(is_late),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        posted_at = coalesce("posted_at", expr("TIMESTAMP_NTZ '1970-01-01'"))
        log_columns = {"posted_at": posted_at, "batch_id": lit(batch_id).cast("bigint")}
        batch_days = seen_log.append(batch_df.withColumns(log_columns))
        history_df = seen_log.read(batch_days).filter(col("batch_id") < batch_id)
        seen_ids = history_df.select("transfer_id").distinct()
        new_transfers = checkpointed(
            batch_df.dropDuplicates(["transfer_id"]).join(
                seen_ids, "transfer_id", "anti"
            )
        )
        dated_transfers = new_transfers.filter(~is_undated).withColumn(
            "activity_date", to_date("made_at")
        )
        updated_totals = (
            totals.read()
            .unionByName(
                dated_transfers.withColumns(metrics).select(totals.schema.names)
            )
            .groupBy("activity_date", "channel")
            .agg(*(total(name).alias(name) for name in metrics))
        )
        run_concurrently(
            spark,
            lambda: totals.replace(updated_totals, batch_id),
            lambda: quarantine.add(
                new_transfers.filter(is_undated | is_late), batch_id
            ),
        )

    return StreamJob(
        spark, messages.writeStream.foreachBatch(process_batch), folder, totals.read
    )
