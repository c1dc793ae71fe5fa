"""Event-time alerts for shipments that are overdue for departure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    make_dt_interval,
    when,
)

from tradeassay.config import ShipmentDelayConfig
from tradeassay.functions.columns import explode_records
from tradeassay.operators.shipments import ROUTE_KEYS, with_expected_delay
from tradeassay.scaling.staging import checkpointed
from tradeassay.session import run_concurrently
from tradeassay.stores.versioned import VersionedTable
from tradeassay.streaming.job import StreamJob

# A deal event has a null ``shipped_at``; a departure event repeats the deal's columns and sets it.
EVENTS_SCHEMA = (
    "shipment_id bigint, transaction_id string, origin string, destination string, "
    "incoterm string, deal_at timestamp_ntz, shipped_at timestamp_ntz"
)

_ALERTS_SCHEMA = (
    "shipment_id bigint, risk_level string, transaction_id string, due_at timestamp_ntz, "
    "resolved_at timestamp_ntz"
)
_PENDING_SHIPMENTS_SCHEMA = "shipment_id bigint, transaction_id string, overdue_at timestamp_ntz, checked_at timestamp_ntz"


def to_shipment_events(shipments: DataFrame) -> DataFrame:
    """Explode each shipment with a deal time into a deal event and, if shipped, a departure event.

    The output has the ``EVENTS_SCHEMA`` columns plus the event time, ``happened_at``.
    """
    is_departure = explode(array(lit(False), lit(True))).alias("is_departure")
    shipped_at = when(col("is_departure"), col("shipped_at")).alias("shipped_at")
    return (
        shipments.filter(col("deal_at").isNotNull())
        .select("*", is_departure)
        .filter(~col("is_departure") | col("shipped_at").isNotNull())
        .select(
            "shipment_id",
            "transaction_id",
            *ROUTE_KEYS,
            "incoterm",
            "deal_at",
            shipped_at,
        )
        .withColumn("happened_at", coalesce("shipped_at", "deal_at"))
    )


def overdue_alerts(
    events: DataFrame,
    folder: str,
    settings: ShipmentDelayConfig = ShipmentDelayConfig(),
) -> StreamJob:
    """Upsert an alert for each delay risk level a shipment reaches, and resolve it on departure.

    The current time is the maximum event time seen so far. A shipment is tracked only until it
    departs or reaches the highest level, since the departure event alone can resolve its alerts.
    """
    spark, key = events.sparkSession, ["shipment_id"]
    alerts = VersionedTable(
        spark, f"{folder}/alerts", _ALERTS_SCHEMA, [*key, "risk_level"]
    )
    departed_table = VersionedTable(
        spark, f"{folder}/departed", "shipment_id bigint", key
    )
    pending_table = VersionedTable(
        spark, f"{folder}/waiting", _PENDING_SHIPMENTS_SCHEMA
    )
    event_clock = VersionedTable(spark, f"{folder}/clock", "now timestamp_ntz")
    overrun_days = {
        "MEDIUM": 0,
        "HIGH": settings.medium_overrun,
        "CRITICAL": settings.high_overrun,
    }
    deadlines = {
        level: _add_days("overdue_at", lit(days))
        for level, days in overrun_days.items()
    }
    risk_levels = explode_records(
        {"risk_level": level, "due_at": due_at} for level, due_at in deadlines.items()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read state as of the previous batch, so a replayed batch sees the same input.
        event_times = batch_df.select(coalesce("shipped_at", "deal_at")).union(
            event_clock.read(batch_id - 1)
        )
        new_events = with_expected_delay(batch_df.distinct(), settings).withColumn(
            "overdue_at", _add_days("deal_at", col("normal_max") + 1)
        )
        departures = new_events.filter("shipped_at IS NOT NULL")
        run_concurrently(
            spark,
            lambda: event_clock.replace(
                event_times.toDF("at").agg(F.max("at").alias("now")), batch_id
            ),
            lambda: departed_table.add(departures, batch_id),
        )
        deals = new_events.filter("shipped_at IS NULL")
        tracked_df = pending_table.read(batch_id - 1).unionByName(
            deals, allowMissingColumns=True
        )
        unshipped_df = checkpointed(
            tracked_df.join(departed_table.lookup(tracked_df), key, "anti").withColumn(
                "now", event_clock.read().scalar()
            )
        )
        alert_updates = (
            unshipped_df.unionByName(departures, allowMissingColumns=True)
            .select("*", risk_levels, col("shipped_at").alias("resolved_at"))
            .filter(col("due_at") <= coalesce("shipped_at", "now"))
            .filter(col("checked_at").isNull() | (col("due_at") > col("checked_at")))
        )
        now = col("now")
        pending_df = unshipped_df.filter(deadlines["CRITICAL"] > now).withColumn(
            "checked_at", now
        )
        run_concurrently(
            spark,
            lambda: alerts.add(alert_updates, batch_id),
            lambda: pending_table.replace(pending_df, batch_id),
        )

    writer = events.filter(col("deal_at").isNotNull()).writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, writer, folder, alerts.read)


def _add_days(timestamp_column: str, days: Column) -> Column:
    return col(timestamp_column) + make_dt_interval(days)
