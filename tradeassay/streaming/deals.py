"""Streaming jobs over incoming deals and CSV feed lines.

Deals can arrive months late and must still be counted, so no job sets a watermark.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from tradeassay.config import (
    SUSPICION_THRESHOLD,
    AlertRules,
    DetectorConfig,
    MonitoringConfig,
    DetectorWeights,
)
from tradeassay.functions.columns import all_not_null, total
from tradeassay.functions.rules import fraud_rules, is_multiple_of, price_deviation
from tradeassay.operators import feed, pricing, scoring
from tradeassay.operators.vendor_activity import vendor_day_window
from tradeassay.scaling.skew import filter_by_keys
from tradeassay.scaling.staging import Staged, checkpointed
from tradeassay.session import run_concurrently, get_rows_per_task
from tradeassay.sources.schemas import DEAL_SCHEMA, DEAL_DETAIL_COLUMNS, to_ddl
from tradeassay.stores.day_log import DayLog, expand_days
from tradeassay.stores.versioned import VersionedTable
from tradeassay.streaming.job import StreamJob, create_append_job, create_update_job

_VENDOR_DAILY_SCHEMA = (
    "vendor_id string, txn_date date, deals bigint, value double, batch_id bigint"
)
_VELOCITY_ALERTS_SCHEMA = "vendor_id string, window_start date, window_end date, txn_count bigint, total_value_usd double"
_PRICE_SCORES_SCHEMA = (
    "line_id bigint, transaction_id string, commodity string, predicted_price double, "
    "price_zscore double, price_anomaly int"
)
_SUSPICION_SCORES_SCHEMA = (
    "line_id bigint, transaction_id string, vendor_id string, total_value_usd double, "
    "suspicion_index double, suspicious_label string"
)


def rule_alerts(
    deals: DataFrame, folder: str, rules: AlertRules = AlertRules()
) -> StreamJob:
    """Append one alert for each rule that an incoming deal violates."""
    fraud_conditions = fraud_rules(rules)
    conditions = {
        "sanction": fraud_conditions["country"],
        "structuring": fraud_conditions["structuring"],
        "price_deviation": price_deviation() > rules.price_deviation,
        "over_invoicing": fraud_conditions["price"],
        "round_amount": is_multiple_of(col("total_value_usd"), rules.round_unit),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
    alerts = deals.select(
        "transaction_id",
        violated_rule.alias("rule"),
        "vendor_id",
        "txn_date",
        "total_value_usd",
    )
    return create_append_job(alerts.filter(col("rule").isNotNull()), folder, "alerts")


def vendor_velocity(
    deals: DataFrame, folder: str, settings: MonitoringConfig = MonitoringConfig()
) -> StreamJob:
    """Upsert an alert for each vendor and sliding window whose deal count reaches the threshold.

    Each batch logs its counts per vendor and day, then recomputes the affected windows from nearby
    log partitions. Cost therefore depends on batch size, not on how long the job has run. Larger
    batches use more tasks rather than larger ones, as each vendor has a bounded number of dates.
    """
    spark = deals.sparkSession
    window_days = settings.spike_days
    log = DayLog(
        spark,
        f"{folder}/vendor_days",
        _VENDOR_DAILY_SCHEMA,
        "txn_date",
        period_days=4 * window_days,
    )
    key = ["vendor_id", "window_start"]
    alerts = VersionedTable(spark, f"{folder}/alerts", _VELOCITY_ALERTS_SCHEMA, key)
    window_starts = explode(
        sequence(date_sub("txn_date", window_days - 1), "txn_date")
    ).alias(key[1])
    # Upper bound on the deal count of any window containing a day, used to prune before exploding.
    count_upper_bound = F.sum("deals").over(
        vendor_day_window().rangeBetween(1 - window_days, window_days - 1)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = checkpointed(
            batch_df.groupBy("vendor_id", "txn_date")
            .agg(count("*").alias("deals"), total("total_value_usd").alias("value"))
            .withColumn("batch_id", lit(batch_id).cast("bigint"))
        )
        nearby_counts = log.read(
            expand_days(log.append(daily_counts), window_days - 1, window_days - 1)
        )
        num_tasks = math.ceil(nearby_counts.count() / get_rows_per_task(spark))
        windows = (
            filter_by_keys(nearby_counts, daily_counts, ["vendor_id"])
            .repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism), "vendor_id"
            )
            .dropDuplicates(["vendor_id", "txn_date", "batch_id"])
            .withColumn("within_reach", count_upper_bound)
            .filter(col("within_reach") >= settings.spike_deals)
            .select("*", window_starts)
            .groupBy(key)
            .agg(
                F.sum("deals").alias("txn_count"),
                F.sum("value").alias("total_value_usd"),
                (F.max("batch_id") == batch_id).alias("has_changed"),
            )
            .filter(col("has_changed") & (col("txn_count") >= settings.spike_deals))
        )
        alerts.add(
            windows.withColumn("window_end", date_add("window_start", window_days)),
            batch_id,
        )

    writer = deals.filter(
        all_not_null(["vendor_id", "txn_date"])
    ).writeStream.foreachBatch(process_batch)
    return StreamJob(spark, writer, folder, alerts.read)


def price_model_refresh(
    deals: DataFrame, folder: str, state_partitions: int = 2
) -> StreamJob:
    """Refit the fair-price models incrementally. The state is one row of moments per commodity."""
    models = VersionedTable(
        deals.sparkSession,
        f"{folder}/price_models",
        pricing.MODEL_SCHEMA,
        key=["commodity"],
    )

    def refit_models(updated_summaries: DataFrame, batch_id: int) -> None:
        models.add(pricing.with_price_model(updated_summaries), batch_id)

    summaries = pricing.summarise_prices(deals)
    return create_update_job(
        summaries, folder, refit_models, models.read, state_partitions=state_partitions
    )


def price_scoring(
    lines: DataFrame,
    folder: str,
    models: Staged,
    zscore_limit: float = DetectorConfig.price_zscore_limit,
) -> StreamJob:
    """Append each valid line with its price z-score, using fixed fair-price models."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return pricing.score_prices(batch_df, models, zscore_limit)

    return _create_line_scoring_job(lines, folder, _PRICE_SCORES_SCHEMA, score_batch)


def suspicion_scoring(
    lines: DataFrame,
    folder: str,
    detectors: scoring.FittedDetectors,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
) -> StreamJob:
    """Append each valid line with its suspicion index, without refitting the detectors."""

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return scoring.with_suspicion_index(
            detectors.apply(batch_df), weights, threshold
        )

    return _create_line_scoring_job(
        lines, folder, _SUSPICION_SCORES_SCHEMA, score_batch
    )


def ledger_loading(lines: DataFrame, folder: str) -> StreamJob:
    """Upsert valid lines into a transactions table and quarantine rejected lines.

    The table stores each deal's latest line, so a late-arriving older line cannot overwrite it.
    """
    spark = lines.sparkSession
    classified_lines = feed.classify_lines(lines)
    schema = f"{to_ddl(DEAL_SCHEMA)}, received_at timestamp_ntz, line_id bigint, version_count bigint"
    table = VersionedTable(
        spark, f"{folder}/transactions", schema, key=["transaction_id"]
    )
    quarantine = VersionedTable(
        spark, f"{folder}/quarantine", feed.get_rejected_lines(classified_lines).schema
    )
    latest_line = max_by(
        struct(*DEAL_DETAIL_COLUMNS, *feed.LINE_ORDER), struct(*feed.LINE_ORDER)
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = feed.valid_lines(batch_df).withColumn(
            "version_count", lit(1).cast("bigint")
        )
        merged_df = (
            valid_df.unionByName(table.lookup(valid_df))
            .groupBy("transaction_id")
            .agg(
                latest_line.alias("winner"),
                F.sum("version_count").alias("version_count"),
            )
            .select("transaction_id", "winner.*", "version_count")
        )
        run_concurrently(
            spark,
            lambda: table.add(merged_df, batch_id),
            lambda: quarantine.add(feed.get_rejected_lines(batch_df), batch_id),
        )

    def read_transactions() -> DataFrame:
        return (
            table.read()
            .drop("received_at")
            .withColumnRenamed("line_id", "source_line_id")
        )

    return create_update_job(classified_lines, folder, upsert_batch, read_transactions)


def _create_line_scoring_job(
    lines: DataFrame,
    folder: str,
    schema: str,
    score_batch: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Append scored lines per micro-batch, so the lookups in ``score_batch`` can split hot keys."""
    scores = VersionedTable(lines.sparkSession, f"{folder}/scored_lines", schema)

    def append_scores(batch_df: DataFrame, batch_id: int) -> None:
        scores.add(score_batch(batch_df), batch_id)

    writer = feed.valid_lines(feed.classify_lines(lines)).writeStream.foreachBatch(
        append_scores
    )
    return StreamJob(lines.sparkSession, writer, folder, scores.read)
