"""Bounded runs of the streaming jobs, each returning the output its job has written so far.

With ``inbox``, a run processes the Parquet files added to that directory since the last run with
the same ``output_dir``, which suits scheduled runs. Otherwise it backfills from the stored table;
repeating the call resumes an interrupted backfill. A table with multiple Parquet files is streamed
in place. If arrival order matters or there is only one file, the required columns are replayed in
batches instead. To run continuously, see ``StreamJob.start``.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tradeassay.config import (
    SUSPICION_THRESHOLD,
    AlertRules,
    ShipmentDelayConfig,
    DetectorConfig,
    MonitoringConfig,
    Structuring,
    DetectorWeights,
)
from tradeassay.operators import scoring
from tradeassay.plans.detectors import PRICE_MODELS, price_model_fit
from tradeassay.plans.outputs import Outputs
from tradeassay.scaling.staging import materialize
from tradeassay.sources.files import is_write_complete, resolve_table_path, read_table
from tradeassay.sources.schemas import TABLE_SCHEMAS, to_ddl
from tradeassay.streaming import deals, payments, shipments
from tradeassay.streaming.job import (
    JobFactory,
    backfill_in_place,
    process_new_files,
    replay_table,
)


class _StreamSource(NamedTuple):
    """A streaming job's source table, arrival-time column and other required columns."""

    table: str
    arrival: str
    columns: tuple[str, ...]
    in_order: bool = False


_PRICE_COLUMNS = ("market_spot_price", "unit_price_usd")
_BOOKING_COLUMNS = ("vendor_id", "total_value_usd")
_SCREENING_SOURCE = _StreamSource(
    "ledger",
    "txn_date",
    ("transaction_id", "vendor_country", *_BOOKING_COLUMNS, *_PRICE_COLUMNS),
)
_BOOKING_SOURCE = _StreamSource("ledger", "txn_date", _BOOKING_COLUMNS)
_PRICING_SOURCE = _StreamSource(
    "ledger", "txn_date", ("commodity", "volume_mt", "payment_method", *_PRICE_COLUMNS)
)
_FEED_SOURCE = _StreamSource("ledger_feed", "received_at", ("line_id", "csv_line"))
_FEED_WITH_FILE_NAME_SOURCE = _StreamSource(
    "ledger_feed", "received_at", ("line_id", "file_name", "csv_line")
)
_PAYMENT_SOURCE = _StreamSource(
    "transfers",
    "posted_at",
    ("transfer_id", "entity_id", "made_at", "amount"),
    in_order=True,
)
_TRANSFER_MESSAGE_SOURCE = _StreamSource(
    "transfers", "posted_at", tuple(TABLE_SCHEMAS["transfers"])
)


def stream_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    rules: AlertRules = AlertRules(),
) -> DataFrame:
    """Raise an alert as soon as an incoming transaction violates a row-level rule.

    The rules are stateless, so a payment can be held before the nightly scoring runs.
    """
    writer = Outputs(spark, "stream_rule_alerts", output_dir)
    return _run_stream_job(
        partial(deals.rule_alerts, rules=rules),
        writer,
        data_dir,
        _SCREENING_SOURCE,
        inbox,
    )


def stream_vendor_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Alert on vendors that reach ten transactions in a sliding seven-day window."""
    writer = Outputs(spark, "stream_vendor_velocity", output_dir)
    job_factory = partial(deals.vendor_velocity, settings=settings)
    return _run_stream_job(job_factory, writer, data_dir, _BOOKING_SOURCE, inbox)


def stream_price_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Update the fair-price models incrementally, without rereading earlier transactions."""
    writer = Outputs(spark, "stream_price_model_refresh", output_dir)
    return _run_stream_job(
        deals.price_model_refresh, writer, data_dir, _PRICING_SOURCE, inbox
    )


def stream_price_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    zscore_limit: float = DetectorConfig.price_zscore_limit,
) -> DataFrame:
    """Score incoming transactions against fair-price models fitted and saved on the first run.

    The models stay fixed so that a series of mispriced transactions cannot shift the fair price.
    """
    writer = Outputs(spark, "stream_price_scoring", output_dir)
    if not is_write_complete(spark, writer.path(PRICE_MODELS)):
        price_model_fit(spark, data_dir, writer.folder)
    models = materialize(spark.read.parquet(writer.path(PRICE_MODELS)))
    job_factory = partial(deals.price_scoring, models=models, zscore_limit=zscore_limit)
    return _run_stream_job(job_factory, writer, data_dir, _FEED_SOURCE, inbox)


def stream_suspicion_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Assign incoming transactions a provisional suspicion index without rescoring the ledger.

    The first run saves the ledger's vendor results and commodity models; later runs reuse them.
    """
    writer = Outputs(spark, "stream_suspicion_scoring", output_dir)
    paths = [writer.path(name) for name in ("vendor_results", "commodity_models")]
    if not all(is_write_complete(spark, path) for path in paths):
        ledger = read_table(spark, data_dir, "ledger")
        writer.table("vendor_results", scoring.vendor_results(ledger, detectors))
        writer.table("commodity_models", scoring.commodity_models(ledger))
    vendor_results, commodity_models = (
        materialize(spark.read.parquet(path)) for path in paths
    )
    fitted = scoring.FittedDetectors(vendor_results, commodity_models, detectors)
    job_factory = partial(
        deals.suspicion_scoring, detectors=fitted, weights=weights, threshold=threshold
    )
    return _run_stream_job(job_factory, writer, data_dir, _FEED_SOURCE, inbox)


def stream_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
) -> DataFrame:
    """Upsert a stream of CSV lines into the transactions table, applying corrections."""
    writer = Outputs(spark, "stream_ledger_upsert", output_dir)
    return _run_stream_job(
        deals.ledger_loading, writer, data_dir, _FEED_WITH_FILE_NAME_SOURCE, inbox
    )


def stream_rapid_succession(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    settings: Structuring = Structuring(),
) -> DataFrame:
    """Alert on transfers within 24 hours of the entity's previous one, including late arrivals."""
    writer = Outputs(spark, "stream_rapid_succession", output_dir)
    job_factory = partial(payments.rapid_alerts, settings=settings)
    return _run_stream_job(job_factory, writer, data_dir, _PAYMENT_SOURCE, inbox)


def stream_structuring_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    settings: Structuring = Structuring(),
) -> DataFrame:
    """Update each entity's 30-day structuring profile as payment messages arrive."""
    writer = Outputs(spark, "stream_structuring_profile", output_dir)
    job_factory = partial(payments.structuring_profiles, settings=settings)
    return _run_stream_job(job_factory, writer, data_dir, _PAYMENT_SOURCE, inbox)


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    settings: Structuring = Structuring(),
) -> DataFrame:
    """Maintain deduplicated daily payment totals per channel, quarantining late messages."""
    writer = Outputs(spark, "stream_daily_totals", output_dir)
    job_factory = partial(payments.daily_totals, settings=settings)
    return _run_stream_job(
        job_factory, writer, data_dir, _TRANSFER_MESSAGE_SOURCE, inbox
    )


def stream_overdue_shipments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    inbox: str | None = None,
    settings: ShipmentDelayConfig = ShipmentDelayConfig(),
) -> DataFrame:
    """Raise and escalate alerts for overdue shipments, and close them on departure.

    Events in ``inbox`` must match ``tradeassay.streaming.shipments.EVENTS_SCHEMA``.
    """
    job_dir = Outputs(spark, "stream_overdue_shipments", output_dir).folder
    job_factory = partial(shipments.overdue_alerts, settings=settings)
    if inbox is not None:
        return process_new_files(
            spark, inbox, shipments.EVENTS_SCHEMA, job_factory, job_dir
        )
    events = shipments.to_shipment_events(read_table(spark, data_dir, "shipments"))
    return replay_table(events, "happened_at", job_factory, job_dir)


def _run_stream_job(
    job_factory: JobFactory,
    writer: Outputs,
    data_dir: str,
    source: _StreamSource,
    inbox: str | None,
) -> DataFrame:
    spark, job_dir = writer.spark, writer.folder
    if inbox is not None:
        return process_new_files(
            spark, inbox, to_ddl(TABLE_SCHEMAS[source.table]), job_factory, job_dir
        )
    source_df = read_table(spark, data_dir, source.table)
    path = resolve_table_path(spark, data_dir, source.table)
    if (
        path.endswith(".parquet")
        and not source.in_order
        and len(source_df.inputFiles()) > 1
    ):
        return backfill_in_place(source_df, path, job_factory, job_dir)
    required_columns = [
        name for name in source_df.columns if name in (source.arrival, *source.columns)
    ]
    return replay_table(
        source_df.select(required_columns), source.arrival, job_factory, job_dir
    )
