"""Ingestion, validation, storage and profiling of the deal ledger."""

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from tradeassay.functions.columns import date_literal, truncate_to_month
from tradeassay.operators import distribution, feed, quality
from tradeassay.plans.outputs import Outputs
from tradeassay.scaling.skew import ensure_parallelism
from tradeassay.scaling.staging import checkpointed
from tradeassay.session import run_concurrently
from tradeassay.sources.deliveries import split_by_arrival
from tradeassay.sources.files import read_csv, read_table, write_strict_csv
from tradeassay.sources.schemas import DEAL_SCHEMA, DEAL_COLUMNS
from tradeassay.stores.audit_trail import AuditTrail
from tradeassay.stores.indexed_ledger import IndexedLedger
from tradeassay.stores.merged_ledger import MergedLedger
from tradeassay.stores.vendor_totals import VendorTotals


def ledger_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw CSV feed lines into a typed ``transactions`` table, quarantining invalid lines.

    Deals are deduplicated to their latest valid line. Malformed lines are written to
    ``quarantine`` with a rejection reason and do not fail the load.
    """
    writer = Outputs(spark, "ledger_ingest", output_dir)
    classified = feed.stage_classified_lines(
        ensure_parallelism(read_table(spark, data_dir, "ledger_feed"), "line_id")
    )
    observation = Observation()
    deals = feed.current_deals(classified.frame).select(*DEAL_COLUMNS)
    transactions, _ = run_concurrently(
        spark,
        lambda: writer.table(
            "transactions", deals.observe(observation, count("*").alias("rows"))
        ),
        lambda: writer.table("quarantine", feed.get_rejected_lines(classified.frame)),
    )
    writer.report(
        lines_read=classified.rows,
        lines_skipped=classified.figures[feed.SKIPPED],
        lines_rejected=classified.figures[feed.REJECTED],
        lines_superseded=classified.figures[feed.VALID] - observation.get["rows"],
        lines_loaded=observation.get["rows"],
    )
    return transactions


def ledger_feed_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every feed line that was not loaded, with the reason, so senders can correct it.

    This includes valid lines superseded by a later line. The result is written to ``quarantine``.
    """
    lines = ensure_parallelism(read_table(spark, data_dir, "ledger_feed"), "line_id")
    required_columns = (
        *feed.QUARANTINE_COLUMNS,
        "transaction_id",
        "received_at",
        "status",
    )
    classified = checkpointed(feed.classify_lines(lines).select(*required_columns))
    excluded = feed.get_rejected_lines(classified).unionByName(
        feed.get_superseded_lines(classified)
    )
    return Outputs(spark, "ledger_feed_rejects", output_dir).table(
        "quarantine", excluded
    )


def ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    reload: bool = False,
) -> DataFrame:
    """Upsert new deals and corrections from the feed into the stored ledger by transaction id.

    The first run loads the ledger into ``merged_ledger``. Later runs read only the feed and write
    only the changes, unless ``reload`` forces a full reload. A failed run leaves the table
    unchanged. Corrections preserve the analyst's label, and ``change_kind`` records each deal's
    change type. Malformed lines are written to ``quarantine``.
    """
    writer = Outputs(spark, "ledger_upsert", output_dir)
    target = MergedLedger(spark, writer.path("merged_ledger"))
    lines = read_table(spark, data_dir, "ledger_feed")

    def ensure_initial_load() -> None:
        if not reload and not target.is_loaded:
            target.load(read_table(spark, data_dir, "ledger"))

    def upsert_deals() -> None:
        deals = checkpointed(feed.current_deals(classified))
        if reload:
            target.load(read_table(spark, data_dir, "ledger"), deals)
        else:
            target.merge(deals)

    classified, _ = run_concurrently(
        spark, lambda: feed.stage_classified_lines(lines).frame, ensure_initial_load
    )
    run_concurrently(
        spark,
        upsert_deals,
        lambda: writer.table("quarantine", feed.get_rejected_lines(classified)),
    )
    return target.read()


def ledger_audit_trail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, loads: int = 2
) -> DataFrame:
    """Build an SCD Type 2 deal history with each version's validity period and changed columns.

    This shows auditors which invoices were modified after booking. The feed is applied to
    ``history`` in batches by arrival time, and malformed lines are written to ``quarantine``.
    """
    writer = Outputs(spark, "ledger_audit_trail", output_dir)
    audit_trail = AuditTrail(spark, writer.path("history"))
    classified, _ = run_concurrently(
        spark,
        lambda: feed.stage_classified_lines(
            read_table(spark, data_dir, "ledger_feed")
        ).frame,
        lambda: audit_trail.open(read_table(spark, data_dir, "ledger")),
    )
    writer.table("quarantine", feed.get_rejected_lines(classified))
    for batch in split_by_arrival(feed.valid_lines(classified), "received_at", loads):
        audit_trail.apply(batch)
    return audit_trail.read()


def vendor_totals_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialise per-vendor totals from the ledger and update them from monthly feed batches.

    A correction retracts the previous version's contribution, even if the vendor changed. Reruns
    on the same ``output_dir`` apply only new records.
    """
    writer = Outputs(spark, "vendor_totals_refresh", output_dir)
    totals = VendorTotals(spark, writer.folder)
    valid_lines = feed.valid_lines(
        feed.classify_lines(read_table(spark, data_dir, "ledger_feed"))
    )
    lines_with_month = valid_lines.withColumn(
        "month", truncate_to_month(to_date("received_at"))
    )
    lines, _ = run_concurrently(
        spark,
        lambda: writer.table("deliveries", lines_with_month, partition_by=["month"]),
        lambda: totals.open(read_table(spark, data_dir, "ledger")),
    )
    for (month,) in sorted(lines.select("month").distinct().collect()):
        totals.apply(lines.filter(col("month") == date_literal(month)))
    return totals.read()


def ledger_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the ledger as CSV files and read them back. Empty strings become null.

    The ``exchange`` directory can be used as ``data_dir`` for any plan that needs only the ledger.
    """
    string_columns = [name for name, dtype in DEAL_SCHEMA.items() if dtype == "string"]
    ledger = read_table(spark, data_dir, "ledger").replace(
        "", None, subset=string_columns
    )
    path = Outputs(spark, "ledger_csv_roundtrip", output_dir).path(
        "exchange/ledger.csv"
    )
    write_strict_csv(ledger, path)
    return read_csv(spark, path, ledger.schema)


def ledger_indexed_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    vendor: str = "V00000006",
    first_date: dt.date = dt.date(2023, 3, 1),
    last_date: dt.date = dt.date(2023, 3, 31),
    country: str = "Russia",
    commodity: str = "Nickel",
) -> DataFrame:
    """Write an indexed ledger and run lookups by vendor, date range, country and commodity.

    Investigation queries are highly selective, and the layout lets Spark skip most other data.
    """
    path = Outputs(spark, "ledger_indexed_lookups", output_dir).path("ledger_store")
    store = IndexedLedger.write(read_table(spark, data_dir, "ledger"), path)
    lookups = {
        "vendor": store.by_vendor(vendor),
        "date": store.by_dates(first_date, last_date),
        "country": store.by_country(country),
        "commodity": store.by_commodity(commodity),
    }
    results = (
        df.select(lit(name).alias("lookup"), *DEAL_COLUMNS)
        for name, df in lookups.items()
    )
    return reduce(DataFrame.unionByName, results)


def ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the ledger: row count, distinct vendors, countries and commodities, dates and prices.

    Use it to check that a load is complete and covers the expected period.
    """
    return quality.profile_ledger(read_table(spark, data_dir, "ledger"))


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's schema violations and the values that would distort detector results.

    Checks for missing and non-positive values, unknown payment methods, duplicate ids and
    duplicate bookings. Run it before scoring.
    """
    return quality.build_quality_report(read_table(spark, data_dir, "ledger"))


def double_booked_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate deals booked under a new id, which may indicate double invoicing."""
    return quality.find_duplicate_bookings(read_table(spark, data_dir, "ledger"))


def low_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each vendor's deals that are low-value relative to its own average.

    A share near 1 means a few large deals among many small ones, which is typical of structuring.
    """
    return distribution.low_value_shares(read_table(spark, data_dir, "ledger"))


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and low- and high-value thresholds, overall and per commodity.

    The thresholds are the 25th and 99th percentiles of the amounts, as in the rule baseline.
    """
    return distribution.compute_quantiles_by_commodity(
        read_table(spark, data_dir, "ledger")
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and low- and high-value thresholds, overall and per month.

    Allowing a relative rank error of up to 0.1% saves a scan on a large ledger.
    """
    return distribution.estimate_quantiles_by_month(
        read_table(spark, data_dir, "ledger")
    )


def approx_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active vendors per country and month, per country, and overall.

    Uses sketches with a standard error under 1% to avoid shuffling all vendor ids.
    """
    return distribution.estimate_active_vendors(read_table(spark, data_dir, "ledger"))
