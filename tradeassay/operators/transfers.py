"""Detect structuring: splitting a large sum into small payments to stay under a threshold.

The input may contain duplicate messages; rows with the same ``transfer_id`` are counted once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    floor,
    lag,
    lit,
    max_by,
    struct,
    to_date,
    try_divide,
    when,
)

from tradeassay.config import Structuring
from tradeassay.functions.columns import (
    AMOUNT_DECIMAL_TYPE,
    sum_columns,
    all_not_null,
    decimal_amount,
    flag,
    holds,
    hours_interval,
    overflow_amount,
    seconds_between,
)
from tradeassay.functions.rules import is_multiple_of
from tradeassay.scaling.skew import attach
from tradeassay.scaling.timelines import Timeline, apply_per_timeline

_TRANSFER_COLUMNS = ("transfer_id", "entity_id", "made_at")
_SORT_KEYS = ("made_at", "transfer_id")
_SECONDS_PER_HOUR = 3_600
# Minimum score for each risk level; the first matching level applies.
_RISK_LEVELS = {"HIGH": 60, "MEDIUM": 30, "LOW": 0}


def filter_valid_transfers(transfers: DataFrame) -> DataFrame:
    """Drop transfers with a null entity or timestamp and select the required columns."""
    return transfers.filter(all_not_null(["entity_id", "made_at"])).select(
        *_TRANSFER_COLUMNS, "amount"
    )


def time_bucket(bucket_hours: int) -> Column:
    """Return the index of the ``bucket_hours``-wide time bucket that contains ``made_at``."""
    epoch_seconds = seconds_between(expr("TIMESTAMP_NTZ '1970-01-01'"), col("made_at"))
    return floor(epoch_seconds / (bucket_hours * _SECONDS_PER_HOUR))


def screen_amounts(
    transfers: DataFrame, settings: Structuring = Structuring()
) -> DataFrame:
    """Flag each transfer of a round amount just under the reporting threshold."""
    is_near = holds(col("amount").between(*settings.near_band))
    is_round = holds(is_multiple_of(col("amount"), settings.round_unit))
    flags = {
        "near_threshold": is_near,
        "round_amount": is_round,
        "smurfing_flag": is_near & is_round,
    }
    return transfers.select(*_TRANSFER_COLUMNS, "amount").distinct().withColumns(flags)


def compute_transfer_gaps(
    transfers: DataFrame, settings: Structuring = Structuring()
) -> DataFrame:
    """Compute the hours since the entity's previous transfer and flag rapid transfers."""

    def with_previous(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.previous(df.distinct(), ["entity_id"], _SORT_KEYS)

    gap_hours = (
        seconds_between(col("previous.made_at"), col("made_at")) / _SECONDS_PER_HOUR
    )
    return apply_per_timeline(
        filter_valid_transfers(transfers).drop("amount"), "entity_id", with_previous
    ).select(
        *_TRANSFER_COLUMNS,
        col("previous.transfer_id").alias("previous_transfer_id"),
        gap_hours.alias("time_diff_hours"),
        holds(gap_hours <= settings.rapid_hours).alias("is_rapid"),
    )


def compute_trailing_counts(
    transfers: DataFrame, settings: Structuring = Structuring()
) -> DataFrame:
    """Count the entity's transfers with a non-null amount in each transfer's trailing window.

    ``window_count`` includes all transfers with the same timestamp, ``running_count`` only those up
    to the current ``transfer_id``. Both exclude a transfer made exactly ``rapid_hours`` earlier.
    """
    has_amount = flag(col("amount").isNotNull())

    def with_counts(df: DataFrame, timeline: Timeline) -> DataFrame:
        running_counts = timeline.trailing_sums(
            df.distinct(),
            "entity_id",
            _SORT_KEYS,
            hours_interval(settings.rapid_hours),
            {"running_count": has_amount},
            include_start=False,
        )
        partition_keys = ["entity_id", "made_at"]
        descending_order = [desc("transfer_id")]
        return timeline.running_sums(
            running_counts, partition_keys, descending_order, {"to_come": has_amount}
        )

    window_count = col("running_count") + col("to_come") - has_amount
    return apply_per_timeline(
        filter_valid_transfers(transfers), "entity_id", with_counts
    ).select(*_TRANSFER_COLUMNS, window_count.alias("window_count"), "running_count")


def structuring_profiles(
    transfers: DataFrame,
    settings: Structuring = Structuring(),
    only: DataFrame | None = None,
) -> DataFrame:
    """Assess structuring risk over the lookback window ending at each entity's latest transfer.

    ``only`` restricts the assessment to the entities present in that DataFrame.
    """
    valid_transfers = filter_valid_transfers(transfers)
    period_start = F.max("made_at") - hours_interval(settings.lookback_hours)
    periods = valid_transfers.groupBy("entity_id").agg(
        period_start.alias("period_start")
    )
    if only is not None:
        periods = periods.join(
            only.select("entity_id").distinct(), "entity_id", "left_semi"
        )
    totals = (
        attach(valid_transfers, periods, ["entity_id"], how="inner")
        .filter(col("made_at") >= col("period_start"))
        .select("transfer_id", "entity_id", "amount")
        .distinct()
        .groupBy("entity_id")
        .agg(*(F.sum(value).alias(name) for name, value in _tallies(settings).items()))
    )
    return _assess_risk(totals, ["entity_id"], settings)


def daily_assessments(
    transfers: DataFrame, settings: Structuring = Structuring()
) -> DataFrame:
    """Assess each entity's structuring risk as of its last transfer on each active day.

    ``escalated`` marks the days on which the risk level became ``HIGH``.
    """
    metrics = _tallies(settings)

    def assess_daily_risk(df: DataFrame, timeline: Timeline) -> DataFrame:
        lookback = hours_interval(settings.lookback_hours)
        trailing_totals = timeline.trailing_sums(
            df.distinct(),
            "entity_id",
            _SORT_KEYS,
            lookback,
            metrics,
            include_start=True,
        )
        end_of_day_totals = (
            trailing_totals.groupBy(
                "entity_id", to_date("made_at").alias("activity_date")
            )
            .agg(max_by(struct(*metrics), struct(*_SORT_KEYS)).alias("closing"))
            .select("entity_id", "activity_date", "closing.*")
        )
        is_high = col("risk_level") == "HIGH"
        entity_day_window = Window.partitionBy("entity_id").orderBy("activity_date")
        was_high = lag(is_high, 1, False).over(entity_day_window)
        assessments = _assess_risk(
            end_of_day_totals, ["entity_id", "activity_date"], settings
        )
        return assessments.withColumn("escalated", is_high & ~was_high)

    return apply_per_timeline(
        filter_valid_transfers(transfers), "entity_id", assess_daily_risk
    )


def find_payment_chains(
    transfers: DataFrame, settings: Structuring = Structuring()
) -> DataFrame:
    """Sessionize below-threshold transfers into chains and return those whose total reaches it.

    Time buckets are as wide as the maximum gap, so transfers in one bucket always belong to the
    same chain. They are pre-aggregated so window functions process one row per entity and bucket.
    """
    amount = col("amount")
    max_gap_hours = settings.rapid_hours
    buckets = (
        filter_valid_transfers(transfers)
        .filter((amount > 0) & (amount < settings.threshold))
        .distinct()
        .groupBy("entity_id", time_bucket(max_gap_hours).alias("slot"))
        .agg(
            F.min(struct(*_SORT_KEYS)).alias("first"),
            F.max("made_at").alias("ended_at"),
            count("*").alias("transfers"),
            F.sum(amount.cast(AMOUNT_DECIMAL_TYPE)).alias("amount"),
        )
    )
    window = Window.partitionBy("entity_id").orderBy("slot")
    is_new_chain = flag(
        col("first.made_at")
        > lag("ended_at").over(window) + hours_interval(max_gap_hours)
    )
    chains = (
        buckets.withColumn("chain", F.sum(is_new_chain).over(window))
        .groupBy("entity_id", "chain")
        .agg(
            F.min("first").alias("first"),
            F.max("ended_at").alias("ended_at"),
            F.sum("transfers").alias("transfer_count"),
            F.round(F.sum("amount"), 2).cast("double").alias("total_amount"),
        )
    )
    return chains.filter(col("total_amount") >= settings.threshold).select(
        col("first.transfer_id").alias("first_transfer_id"),
        "entity_id",
        col("first.made_at").alias("started_at"),
        "ended_at",
        "transfer_count",
        "total_amount",
    )


def _tallies(settings: Structuring) -> dict[str, Column]:
    """Return the per-transfer expressions that are summed for a risk assessment."""
    amount = col("amount")
    is_below_threshold = amount < settings.threshold
    return {
        "payments": lit(1),
        "amounts": flag(amount.isNotNull()),
        "paid": decimal_amount(amount),
        "outsized": overflow_amount(amount),
        "below": flag(is_below_threshold),
        "near": flag(is_below_threshold & (amount >= settings.near_band[0])),
    }


def _assess_risk(
    totals: DataFrame, keys: list[str], settings: Structuring
) -> DataFrame:
    """Derive summary metrics, a risk score, a risk level and reasons from summed ``_tallies``."""
    transfer_count = col("payments")
    near_count = col("near")
    total_amount = col("paid").cast("double") + col("outsized")
    avg_amount = try_divide(total_amount, col("amounts"))
    below_pct = 100 * col("below") / transfer_count
    # Structuring rules as (condition, points, message).
    rules = [
        (
            (total_amount > 3 * settings.threshold) & (transfer_count >= 5),
            30,
            "Multiple transactions totaling >3x threshold",
        ),
        (
            near_count >= 3,
            40,
            concat(near_count.cast("string"), lit(" transactions near threshold")),
        ),
        (
            (below_pct > 80) & (transfer_count > 5),
            20,
            "Most transactions below threshold",
        ),
        (
            (transfer_count >= 10) & (avg_amount < settings.threshold / 2),
            10,
            "High frequency, low average amount",
        ),
    ]
    score = sum_columns(flag(condition) * points for condition, points, _ in rules)
    risk_level = coalesce(
        *(
            when(col("risk_score") >= min_score, name)
            for name, min_score in _RISK_LEVELS.items()
        )
    )
    reasons = array_compact(
        array(*(when(condition, message) for condition, _, message in rules))
    )
    return totals.withColumn("risk_score", score).select(
        *keys,
        total_amount.alias("total_amount"),
        transfer_count.alias("transaction_count"),
        avg_amount.alias("avg_amount"),
        below_pct.alias("below_threshold_pct"),
        near_count.alias("near_threshold_count"),
        "risk_score",
        risk_level.alias("risk_level"),
        reasons.alias("flags"),
    )
