"""Ledger scoring with the ensemble suspicion index and the rule baseline, plus related reports.

Each report scores the ledger itself unless ``scored_path`` points to the table written by
``score_ledger``. For a large ledger, score once and pass that path to every report.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tradeassay.config import (
    SUSPICION_THRESHOLD,
    BaselineRules,
    DetectorConfig,
    DetectorWeights,
)
from tradeassay.functions.columns import sum_columns
from tradeassay.ml.metrics import classification_metrics
from tradeassay.operators import (
    backtest,
    baseline,
    scoring,
    shipments,
    star,
    transfers,
    triage,
)
from tradeassay.plans.outputs import Outputs, collect_summary, collect_rows
from tradeassay.scaling.staging import checkpointed
from tradeassay.session import run_concurrently
from tradeassay.sources import storage
from tradeassay.sources.files import read_table
from tradeassay.sources.schemas import GROUND_TRUTH_COLUMN

SCORED_LEDGER = "scored_ledger"


def score_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Score every deal with six detectors, fuse them into a 0-100 index, label it and save it.

    The table is ``scored_ledger``. The report gives the numbers of deals, vendors and countries,
    the run's summary, its overlap with the rule baseline, and any commodities left without a model.
    """
    ledger = read_table(spark, data_dir, "ledger")
    return score_and_save_ledger(ledger, output_dir, weights, threshold, detectors)


def score_and_save_ledger(
    ledger: DataFrame,
    output_dir: str | None,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Run the ``score_ledger`` job on an existing ledger DataFrame."""
    spark = ledger.sparkSession
    writer = Outputs(spark, "score_ledger", output_dir)

    def score_and_save() -> tuple[DataFrame, scoring.FittedDetectors]:
        fitted = scoring.fit_detectors(ledger, detectors)
        df = scoring.with_suspicion_index(fitted.apply(ledger), weights, threshold)
        return writer.table(SCORED_LEDGER, df.select(*scoring.SCORED_COLUMNS)), fitted

    def summarise_scores() -> list:
        histogram = checkpointed(
            triage.build_index_histogram(scored_df, "vendor_country")
        )
        countries = histogram.select("vendor_country").dropna().distinct()
        summary_df = triage.summarise_histogram(histogram)
        return run_concurrently(
            spark, lambda: collect_summary(summary_df), countries.count
        )

    (scored_df, fitted), amount_thresholds = run_concurrently(
        spark, score_and_save, lambda: baseline.compute_amount_thresholds(ledger)
    )
    (summary, country_count), overlap = run_concurrently(
        spark,
        summarise_scores,
        lambda: collect_summary(
            baseline.summarise_baseline_overlap(scored_df, amount_thresholds)
        ),
    )
    ledger_counts = {
        "txn_count": summary["txn_count"],
        "vendor_count": fitted.vendors.rows,
        "country_count": country_count,
    }
    writer.report(
        ledger=ledger_counts,
        summary=summary,
        baseline_overlap=overlap,
        unsolvable_commodities=fitted.commodities.figures["unsolvable"],
    )
    return scored_df


def load_or_score_ledger(
    spark: SparkSession,
    data_dir: str,
    scored_path: str | None,
    fusion_params: tuple[DetectorWeights, float] | None = None,
) -> DataFrame:
    """Load the scored ledger from ``scored_path``, or score the ledger if no path is given.

    ``fusion_params`` is a (weights, threshold) pair that overrides the saved or default values.
    """
    if scored_path is None:
        return scoring.score(
            read_table(spark, data_dir, "ledger"), *(fusion_params or ())
        )
    saved_df = spark.read.parquet(storage.require_path(spark, scored_path))
    return (
        scoring.with_suspicion_index(saved_df, *fusion_params)
        if fusion_params
        else saved_df
    )


def scoring_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    scored_path: str | None = None,
) -> DataFrame:
    """Summarise a scoring run: alert rate, index distribution and flags per detector."""
    return triage.summary(
        load_or_score_ledger(spark, data_dir, scored_path, (weights, threshold))
    )


def baseline_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    rules: BaselineRules = BaselineRules(),
    scored_path: str | None = None,
) -> DataFrame:
    """Compare the ensemble labels with the rule baseline: agreement, new flags and dropped flags.

    Shows which alerts would be gained and lost by switching from the rules to the index.
    """
    scored_df = load_or_score_ledger(spark, data_dir, scored_path, (weights, threshold))
    ledger = scored_df if scored_path else read_table(spark, data_dir, "ledger")
    return baseline.summarise_baseline_overlap(
        scored_df, baseline.compute_amount_thresholds(ledger, rules), rules
    )


def fusion_tuning_grid(
    spark: SparkSession, data_dir: str, *, weights: DetectorWeights = DetectorWeights()
) -> DataFrame:
    """Report alert volume and accuracy across thresholds and leave-one-out detector ablations.

    Use this to choose a threshold that keeps the alert volume within investigator capacity.
    """
    return triage.build_tuning_grid(
        scoring.run_detectors(read_table(spark, data_dir, "ledger")), weights
    )


def evaluate_detectors(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Evaluate each detector's flag and the ensemble label against the analysts' ground truth.

    Shows which detectors justify their weight and which mostly produce false positives.
    """
    scored_df = scoring.score(
        read_table(spark, data_dir, "ledger"), weights, threshold, detectors
    )
    predictions = {
        name: col(column) == 1 for name, column in scoring.DETECTOR_FLAGS.items()
    }
    predictions["fused"] = scoring.is_suspicious()
    metrics = classification_metrics(scored_df, GROUND_TRUTH_COLUMN, predictions)
    return metrics.withColumnRenamed("model", "detector")


def suspicion_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    detectors: DetectorConfig = DetectorConfig(),
) -> DataFrame:
    """Run a walk-forward backtest, scoring each month's transactions using only earlier months.

    Scoring the full ledger leaks future data to the detectors; the backtest shows which alerts they
    would raise in production. Writes the ``backtest`` table and reports monthly counts.
    """
    ledger = read_table(spark, data_dir, "ledger")
    writer = Outputs(spark, "suspicion_backtest", output_dir)
    scored_df = backtest.score_month_by_month(
        ledger, weights, threshold, detectors
    ).select(
        "transaction_id",
        backtest.MONTH_COLUMN,
        "price_zscore",
        "mahalanobis_pvalue",
        "benford_pvalue",
        "smurf_combined",
        "velocity_score",
        "suspicion_index",
        "suspicious_label",
    )
    saved_df = writer.table("backtest", scored_df)
    monthly_counts = saved_df.groupBy(
        col(backtest.MONTH_COLUMN).cast("string").alias("month")
    ).agg(
        count("suspicion_index").alias("scored"),
        count_if(isnull("suspicion_index")).alias("unscored"),
        count_if(scoring.is_suspicious()).alias("suspicious"),
    )
    writer.report(months=collect_rows(monthly_counts.orderBy("month")))
    return saved_df


def review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: DetectorWeights = DetectorWeights(),
    threshold: float = SUSPICION_THRESHOLD,
    length: int = 20,
    scored_path: str | None = None,
) -> DataFrame:
    """Return each month's most suspicious transactions with their top contributing detector."""
    scored_df = load_or_score_ledger(spark, data_dir, scored_path, (weights, threshold))
    return triage.build_monthly_review_queue(scored_df, weights, length)


def vendor_case_file(
    spark: SparkSession, data_dir: str, *, scored_path: str | None = None
) -> DataFrame:
    """Combine each vendor's ledger scores, shipment delays and payment structuring profile.

    The three come from separate sources, so ``warning_sources`` counts independent warnings.
    """
    scored_df, profiles = run_concurrently(
        spark,
        lambda: load_or_score_ledger(spark, data_dir, scored_path),
        lambda: transfers.structuring_profiles(
            read_table(spark, data_dir, "transfers")
        ),
    )
    ledger = scored_df if scored_path else read_table(spark, data_dir, "ledger")
    graded_df = shipments.grade_delays(read_table(spark, data_dir, "shipments"))
    vendors = star.build_vendor_dimension(star.build_fact_table(scored_df), ledger)
    return triage.build_case_files(vendors, ledger, graded_df, profiles)


def rule_baseline_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: BaselineRules = BaselineRules(),
    extra_columns: bool = False,
) -> DataFrame:
    """Label each transaction with the six baseline rules and write the ``labelled_ledger`` table.

    The rules flag a sanctioned country, a price far from spot, a very high or round amount,
    open-account terms, and many small transactions. One flag is common; two mark a transaction as
    suspicious. With ``extra_columns``, columns outside the declared schema are also written, except
    for existing baseline labels.
    """
    ledger = read_table(spark, data_dir, "ledger", extra_columns=extra_columns)
    ledger = ledger.drop(*baseline.BASELINE_COLUMNS)
    writer = Outputs(spark, "rule_baseline_labels", output_dir)
    observation = Observation()
    amount_thresholds = baseline.compute_amount_thresholds(ledger, rules)
    labelled_df = baseline.label_by_rules(ledger, amount_thresholds, rules).observe(
        observation,
        count("*").alias("txn_count"),
        count_if(scoring.is_suspicious()).alias("suspicious_count"),
    )
    saved_df = writer.table("labelled_ledger", labelled_df)
    writer.report(**observation.get)
    return saved_df.select("transaction_id", *baseline.BASELINE_COLUMNS)


def approx_rule_baseline(
    spark: SparkSession, data_dir: str, *, rules: BaselineRules = BaselineRules()
) -> DataFrame:
    """Apply the six baseline rules with approximate thresholds, avoiding one ledger scan."""
    ledger = read_table(spark, data_dir, "ledger")
    amount_thresholds = baseline.compute_amount_thresholds(ledger, rules, exact=False)
    return baseline.label_by_rules(ledger, amount_thresholds, rules).select(
        "transaction_id",
        lit(amount_thresholds.small).cast("double").alias("small_limit"),
        lit(amount_thresholds.high).cast("double").alias("high_limit"),
        sum_columns(col(name) for name in baseline.FIXED_RULES).alias(
            "fixed_rule_count"
        ),
        "high_value_risk",
        "smurfing_risk",
        "suspicion_score",
        "suspicious_label",
    )
