"""Triage of a scored ledger: summary statistics, threshold tuning, review queues and case files."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bround,
    col,
    count,
    count_if,
    desc,
    element_at,
    explode,
    floor,
    get,
    lit,
    percentile,
    posexplode,
    when,
)

from tradeassay.config import DetectorWeights
from tradeassay.functions.columns import (
    sum_columns,
    explode_records,
    flag,
    truncate_to_month,
    safe_divide,
    total,
)
from tradeassay.operators.scoring import (
    detector_signals,
    index_terms,
    is_suspicious,
    suspicion_index,
)
from tradeassay.operators.star import HIGH_RISK
from tradeassay.scaling.ranking import get_top_n_per_group
from tradeassay.sources.schemas import GROUND_TRUTH_COLUMN

# Maps each count column in the summary to the detector flag it counts.
_FLAG_COUNTS = {
    "ofac_flags": "ofac_flag",
    "price_anomalies": "price_anomaly",
    "benford_anomalies": "benford_anomaly",
    "smurf_anomalies": "smurf_anomaly",
    "velocity_anomalies": "velocity_anomaly",
    "statistical_outliers": "statistical_outlier",
}


def summary(scored_df: DataFrame) -> DataFrame:
    """Return one row with the suspicious rate, index statistics and flag counts per detector."""
    return summarise_histogram(build_index_histogram(scored_df))


def build_index_histogram(scored_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count transactions and flags, grouped by suspicion index and ``group_cols``.

    The index ranges from 0 to 100 with two decimals, so it has at most 10,001 distinct values.
    This keeps the histogram small while still giving an exact median.
    """
    return scored_df.groupBy("suspicion_index", *group_cols).agg(
        count("*").alias("deals"),
        F.sum(flag(is_suspicious())).alias("suspicious"),
        *(F.sum(name).alias(name) for name in _FLAG_COUNTS.values()),
    )


def summarise_histogram(histogram_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_index_histogram`` into the ``summary`` row."""
    index = col("suspicion_index")
    txn_count = total("deals")
    suspicious_count = total("suspicious")
    scored_count = F.sum(when(index.isNotNull(), col("deals")))
    return histogram_df.agg(
        txn_count.alias("txn_count"),
        suspicious_count.alias("suspicious_count"),
        (txn_count - suspicious_count).alias("non_suspicious_count"),
        safe_divide(100 * suspicious_count, txn_count).alias("suspicious_pct"),
        (F.sum(index * col("deals")) / scored_count).alias("mean_index"),
        percentile(index, 0.5, col("deals")).alias("median_index"),
        F.max(index).alias("max_index"),
        *(
            total(flag_col).alias(count_col)
            for count_col, flag_col in _FLAG_COUNTS.items()
        ),
    )


def build_tuning_grid(
    detections_df: DataFrame,
    weights: DetectorWeights = DetectorWeights(),
    thresholds: Sequence[int] = range(20, 61, 5),
) -> DataFrame:
    """Compute alerts, precision and recall per threshold for full and leave-one-out weights.

    Thresholds are integers, so the whole grid can be derived from a single pass that counts
    transactions by weight set, label and floored index.
    """
    weight_sets = {"none": weights} | _leave_one_out_weights(weights)
    signals = detector_signals()
    signal_cols = {name: col(name) for name in signals}
    indices = array(
        *(
            suspicion_index(weight_set, signal_cols)
            for weight_set in weight_sets.values()
        )
    )
    counts_df = (
        detections_df.select(GROUND_TRUTH_COLUMN, explode_records([signals]))
        .select(GROUND_TRUTH_COLUMN, posexplode(indices).alias("weighting", "index"))
        .groupBy("weighting", GROUND_TRUTH_COLUMN, floor("index").alias("points"))
        .count()
    )
    # Placeholder rows with null counts keep the grid complete when the ledger is empty.
    placeholder_df = detections_df.sparkSession.range(
        len(weight_sets), numPartitions=1
    ).toDF("weighting")
    grid_df = counts_df.unionByName(placeholder_df, allowMissingColumns=True).select(
        "*",
        get(lit(list(weight_sets)), col("weighting").cast("int")).alias("dropped"),
        explode(lit(sorted(set(thresholds)))).alias("threshold"),
    )

    def count_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    is_flagged = col("points") >= col("threshold")
    label = col(GROUND_TRUTH_COLUMN)
    tp = count_where(is_flagged & (label == 1))
    fp = count_where(is_flagged & (label == 0))
    fraud_count = count_where(label == 1)
    return grid_df.groupBy("dropped", "threshold").agg(
        count_where(is_flagged).alias("flagged"),
        tp.alias("tp"),
        fp.alias("fp"),
        (fraud_count - tp).alias("fn"),
        safe_divide(tp, tp + fp).alias("precision"),
        safe_divide(tp, fraud_count).alias("recall"),
    )


def build_monthly_review_queue(
    scored_df: DataFrame, weights: DetectorWeights = DetectorWeights(), length: int = 20
) -> DataFrame:
    """Return each month's most suspicious transactions with their top contributing detector."""
    candidates_df = scored_df.filter(is_suspicious() & col("txn_date").isNotNull())
    queue_df = get_top_n_per_group(
        candidates_df.withColumn("txn_month", truncate_to_month("txn_date")),
        ["txn_month"],
        [desc("suspicion_index"), "transaction_id"],
        length,
        "queue_rank",
    )
    terms = index_terms(weights, detector_signals())
    contributions = array(*(bround(term, 6) for term in terms.values()))
    max_position = array_position(contributions, array_max(contributions)).cast("int")
    return queue_df.select(
        "txn_month",
        "queue_rank",
        "transaction_id",
        "vendor_id",
        "total_value_usd",
        "suspicion_index",
        element_at(lit(list(terms)), max_position).alias("main_driver"),
    )


def build_case_files(
    vendors_df: DataFrame,
    ledger_df: DataFrame,
    graded_shipments_df: DataFrame,
    profiles_df: DataFrame,
) -> DataFrame:
    """Join ledger risk, shipment delays and payment structuring into one row per vendor.

    Each source is aggregated to one row per join key first, to avoid join fan-out.
    """
    count_cols = ("shipment_count", "delay_anomaly_count")
    shipment_counts_df = (
        graded_shipments_df.groupBy("transaction_id")
        .agg(
            count("*").alias(count_cols[0]), count_if("is_anomaly").alias(count_cols[1])
        )
        .join(ledger_df.select("transaction_id", "vendor_id"), "transaction_id")
        .groupBy("vendor_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    structuring_df = profiles_df.select(
        col("entity_id").alias("vendor_id"),
        col("risk_level").alias("structuring_level"),
    )
    warning_conditions = [
        col("vendor_risk_category") == HIGH_RISK,
        col("delay_anomaly_count") > 0,
        col("structuring_level") == "HIGH",
    ]
    return (
        vendors_df.drop("vendor_country", "total_txn_volume_usd", "avg_usi_score")
        .join(shipment_counts_df, "vendor_id", "left")
        .join(structuring_df, "vendor_id", "left")
        .fillna(0, count_cols)
        .withColumn(
            "warning_sources",
            sum_columns(flag(condition) for condition in warning_conditions),
        )
    )


def _leave_one_out_weights(weights: DetectorWeights) -> dict[str, DetectorWeights]:
    """Zero each detector's weight in turn and renormalise the rest, skipping all-zero sets."""
    weight_sets = {}
    for detector in asdict(weights):
        ablated_weights = asdict(weights) | {detector: 0.0}
        if weight_sum := sum(ablated_weights.values()):
            weight_sets[detector] = DetectorWeights(
                **{
                    name: weight / weight_sum
                    for name, weight in ablated_weights.items()
                }
            )
    return weight_sets
