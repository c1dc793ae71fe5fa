"""Training and evaluation of fraud classifiers, from three fixed rules to tree ensembles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, count, expr, lit, when

from tradeassay.config import FraudRules
from tradeassay.functions.columns import flag, holds, map_lookup, total
from tradeassay.functions.rules import any_fraud_rule, fraud_rules, typology
from tradeassay.ml.features import has_all_features, one_hot_encode
from tradeassay.ml.logistic import fit_flag_model
from tradeassay.ml.metrics import classification_metrics
from tradeassay.ml.split import SEED, TEST, TRAIN, with_split
from tradeassay.ml.trees import (
    FEATURES,
    Boosting,
    Forest,
    TreeClassifier,
    fit_trees,
    build_training_set,
    with_prediction,
)
from tradeassay.operators import feed
from tradeassay.operators.scoring import is_suspicious
from tradeassay.plans.ledger import ledger_upsert
from tradeassay.plans.outputs import Outputs, collect_summary, collect_rows
from tradeassay.plans.scoring import SCORED_LEDGER, load_or_score_ledger
from tradeassay.scaling.staging import Staged, checkpointed, materialize, written
from tradeassay.session import run_concurrently
from tradeassay.sources.files import is_write_complete, read_table, get_table_columns
from tradeassay.sources.schemas import GROUND_TRUTH_COLUMN, TABLE_SCHEMAS

_PREDICTION = "is_fraud_c"
_EARLIER_PREDICTION = "earlier_is_fraud_c"


def stratified_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Split labelled transactions into train and test sets (default 80/20), stratified by label.

    Fraud is rare, so a plain random split could leave too few positives to evaluate a model. The
    split is deterministic for a given seed and input.
    """
    labelled_df = _load_labelled_examples(spark, data_dir).filter(
        col("label").isin(0, 1)
    )
    return with_split(labelled_df, test_share, seed).select(
        "transaction_id", "label", "split"
    )


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build four numeric features and one-hot encode country, commodity and payment method.

    Encodings are returned as lists of indices and names for use by external models. The first level
    of each category is dropped because the other levels imply it.
    """
    return one_hot_encode(read_table(spark, data_dir, "ledger"))


def rule_model_metrics(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Evaluate the three fraud rules, individually and combined, against analyst labels.

    These metrics are the baseline for trained models.
    """
    predictions = {f"{name}_rule": rule for name, rule in fraud_rules(rules).items()}
    predictions["any_rule"] = any_fraud_rule(rules)
    return classification_metrics(
        read_table(spark, data_dir, "ledger"), GROUND_TRUTH_COLUMN, predictions
    )


def typology_breakdown(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Count fraudulent transactions by their combination of typologies.

    A transaction is fraudulent if an analyst labelled it so, or if it is unlabelled and matches a
    rule. Fraud that matches no rule is reported separately to show how much the rules miss.
    """
    is_fraud = coalesce(col(GROUND_TRUTH_COLUMN) == 1, any_fraud_rule(rules))
    return (
        read_table(spark, data_dir, "ledger")
        .filter(is_fraud)
        .groupBy(typology(rules).alias("fraud_type"))
        .agg(
            count("*").alias("txn_count"),
            total("total_value_usd").alias("total_value_usd"),
        )
    )


def fraud_logistic(
    spark: SparkSession, data_dir: str, *, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Fit a logistic regression on the three rule flags and score every transaction.

    The flags are the only features, so each fraud probability can be explained to an auditor.
    """
    ledger_df = read_table(spark, data_dir, "ledger")
    rule_conditions = fraud_rules(rules)
    probability = fit_flag_model(
        ledger_df, list(rule_conditions.values()), GROUND_TRUTH_COLUMN
    )
    flags = (flag(rule).alias(f"{name}_flag") for name, rule in rule_conditions.items())
    scored_df = ledger_df.select(
        "transaction_id", *flags, probability.alias("probability")
    )
    return with_prediction(scored_df)


def fraud_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Forest = Forest(),
    seed: int = SEED,
) -> DataFrame:
    """Train a random forest on raw features, score all transactions and report test metrics.

    Rule flags are not used as features, so the model can detect fraud the rules do not cover.
    Scores are saved as ``fraud_scores``, and the report includes feature importances.
    """
    writer = Outputs(spark, "fraud_forest", output_dir)
    return _train_and_score(
        _load_labelled_examples(spark, data_dir), writer, settings, seed
    )


def fraud_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Boosting = Boosting(),
    seed: int = SEED,
) -> DataFrame:
    """Train boosted trees on raw features, score all transactions and report test metrics.

    Unlike the random forest, this model does not balance classes, so it tends to produce fewer
    false positives. Scores are saved as ``fraud_scores``.
    """
    writer = Outputs(spark, "fraud_boosting", output_dir)
    return _train_and_score(
        _load_labelled_examples(spark, data_dir), writer, settings, seed
    )


def six_model_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    rules: FraudRules = FraudRules(),
    forest: Forest = Forest(),
    boosting: Boosting = Boosting(),
    scored_path: str | None = None,
) -> DataFrame:
    """Evaluate three rules and three trained models on one test set and save the metrics as CSV.

    The label is the suspicious flag if ``scored_path`` contains a scored ledger, otherwise the
    analyst label. A ledger with no label column is labelled by the rules themselves, which inflates
    their precision.
    """
    if scored_path and is_write_complete(spark, scored_path):
        examples_df = _build_flag_examples(spark.read.parquet(scored_path))
    elif GROUND_TRUTH_COLUMN in get_table_columns(spark, data_dir, "ledger"):
        examples_df = _load_labelled_examples(spark, data_dir)
    else:
        examples_df = _load_labelled_examples(spark, data_dir).withColumn(
            "label", flag(any_fraud_rule(rules))
        )
    staged_split = _stage_split(examples_df.filter(col("label").isin(0, 1)), seed)
    scored_df = _with_model_scores(staged_split.frame, rules, forest, boosting, seed)
    writer = Outputs(spark, "six_model_benchmark", output_dir)
    return writer.csv("evaluation", _evaluate_models(scored_df, staged_split.rows))


def scored_flag_benchmark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = SEED,
    rules: FraudRules = FraudRules(),
    forest: Forest = Forest(),
    boosting: Boosting = Boosting(),
    scored_path: str | None = None,
) -> DataFrame:
    """Evaluate how well three rules and three models predict the suspicious flag from a single row.

    Their misses show what the detectors gain from other transactions of the same vendor and
    commodity. Reuses a scored ledger at ``scored_path`` or in ``output_dir``, otherwise scores the
    ledger. Saves the six scores per transaction as ``model_scores`` and metrics as ``evaluation``.
    """
    writer = Outputs(spark, "scored_flag_benchmark", output_dir)
    resolved_path = scored_path or writer.path(SCORED_LEDGER)
    scored_ledger_df = load_or_score_ledger(
        spark,
        data_dir,
        resolved_path if is_write_complete(spark, resolved_path) else None,
    )
    staged_split = _stage_split(written(_build_flag_examples(scored_ledger_df)), seed)
    scored_df = _with_model_scores(staged_split.frame, rules, forest, boosting, seed)
    saved_df = writer.table(
        "model_scores", scored_df.withColumnRenamed("label", "suspicious_flag")
    )
    labelled_df = saved_df.withColumnRenamed("suspicious_flag", "label")
    writer.csv("evaluation", _evaluate_models(labelled_df, staged_split.rows))
    return saved_df


def predict_and_label(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: FraudRules = FraudRules(),
    settings: Boosting = Boosting(),
    seed: int = SEED,
    extra_columns: bool = False,
) -> DataFrame:
    """Label the full ledger with boosted trees trained on rule labels, and assign typologies.

    Analyst labels are excluded from training and used only for the report's metrics. If there are
    none, the report compares against a previous run's ``is_fraud_c``, if the ledger has that
    column. Both comparisons are in-sample; use ``six_model_benchmark`` for held-out metrics. With
    ``extra_columns``, the saved ``predicted_ledger`` also keeps columns outside the ledger schema.
    """
    ledger_df = read_table(spark, data_dir, "ledger", extra_columns=True)
    if not extra_columns:
        allowed_cols = (*TABLE_SCHEMAS["ledger"], _PREDICTION)
        ledger_df = ledger_df.select(
            *(name for name in ledger_df.columns if name.lower() in allowed_cols)
        )
    writer = Outputs(spark, "predict_and_label", output_dir)
    labelled_df = _label_and_save_ledger(ledger_df, writer, rules, settings, seed)
    return labelled_df.select("transaction_id", "rule_label", _PREDICTION, "fraud_type")


def relabel_after_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: FraudRules = FraudRules(),
    settings: Boosting = Boosting(),
    seed: int = SEED,
) -> DataFrame:
    """Label an unreviewed ledger, upsert the feed, relabel it and show which labels changed.

    The initial labels are saved under ``before_feed``. The second run saves ``predicted_ledger``
    with all input columns and reports its agreement with the first run.
    """
    writer = Outputs(spark, "relabel_after_feed", output_dir)
    before_feed_writer = Outputs(spark, "predict_and_label", writer.path("before_feed"))
    ledger_df = read_table(spark, data_dir, "ledger").drop(GROUND_TRUTH_COLUMN)
    previous_labels_df, merged_df = run_concurrently(
        spark,
        lambda: _label_and_save_ledger(
            ledger_df, before_feed_writer, rules, settings, seed
        ).select("transaction_id", _PREDICTION),
        lambda: ledger_upsert(spark, data_dir, writer.folder, reload=True).drop(
            GROUND_TRUTH_COLUMN
        ),
    )
    joined_df = written(merged_df.join(previous_labels_df, "transaction_id", "left"))
    label_delta = col(_PREDICTION) - col(_EARLIER_PREDICTION)
    return _label_and_save_ledger(joined_df, writer, rules, settings, seed).select(
        "transaction_id",
        "change_kind",
        "rule_label",
        _EARLIER_PREDICTION,
        _PREDICTION,
        "fraud_type",
        map_lookup(
            {1: "raised", -1: "cleared", 0: "same"}, label_delta, default=None
        ).alias("label_change"),
    )


def feed_fraud_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Forest = Forest(),
    seed: int = SEED,
) -> DataFrame:
    """Score incoming feed transactions with a saved random forest, ahead of analyst review.

    The first run trains the model on all labelled transactions and saves it as ``classifier``.
    Later runs with the same ``output_dir`` read only the feed; use a new directory to retrain.
    """
    classified_df = feed.classify_lines(read_table(spark, data_dir, "ledger_feed"))
    writer = Outputs(spark, "feed_fraud_scores", output_dir)
    model_path = writer.path("classifier")
    if not TreeClassifier.is_saved(spark, model_path):
        training_set = build_training_set(
            read_table(spark, data_dir, "ledger"), GROUND_TRUTH_COLUMN
        )
        fit_trees(training_set, settings, seed).save(spark, model_path)
    incoming_df = checkpointed(feed.current_deals(classified_df))
    scored_df = with_prediction(
        TreeClassifier.load(spark, model_path).score(incoming_df)
    )
    output_cols = ("transaction_id", "line_id", "vendor_id", "total_value_usd")
    return writer.table(
        "feed_scores", scored_df.select(*output_cols, "probability", "prediction")
    )


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load transactions with complete features, using the analyst label as ``label``."""
    ledger_df = read_table(spark, data_dir, "ledger")
    return ledger_df.filter(has_all_features()).withColumnRenamed(
        GROUND_TRUTH_COLUMN, "label"
    )


def _build_flag_examples(scored_df: DataFrame) -> DataFrame:
    """Select scored transactions with complete features, using the suspicious flag as ``label``."""
    label = flag(is_suspicious()).alias("label")
    return scored_df.filter(has_all_features()).select(
        "transaction_id", *FEATURES, label
    )


def _stage_split(examples_df: DataFrame, seed: int) -> Staged:
    """Add the ``split`` column and materialize the result once for reuse across models."""
    projected_df = examples_df.select("transaction_id", *FEATURES, "label")
    return materialize(with_split(projected_df, seed=seed), sized=False, keep=written)


def _with_model_scores(
    split_df: DataFrame,
    rules: FraudRules,
    forest: Forest,
    boosting: Boosting,
    seed: int,
) -> DataFrame:
    """Train three models and add their probabilities and the three rule flags to each row.

    All six are computed in one pass without a shuffle. Probabilities are null if the training data
    has only one class.
    """
    spark = split_df.sparkSession
    rule_conditions = fraud_rules(rules)
    train_df = split_df.filter(col("split") == TRAIN)
    training_set = build_training_set(train_df, "label")
    logistic_probability, *tree_classifiers = run_concurrently(
        spark,
        lambda: fit_flag_model(train_df, list(rule_conditions.values()), "label"),
        lambda: fit_trees(training_set, forest, seed, core_share=0.5),
        lambda: fit_trees(training_set, boosting, seed, core_share=0.5),
    )
    flags = {f"{name}_rule": flag(rule) for name, rule in rule_conditions.items()}
    scored_df = split_df.withColumns(
        flags | {"logistic_probability": logistic_probability}
    )
    for name, classifier in zip(
        ("forest_probability", "boosting_probability"), tree_classifiers, strict=True
    ):
        if classifier.model is None:
            scored_df = scored_df.withColumn(name, lit(None).cast("double"))
        else:
            scored_df = classifier.score(scored_df, name)
    return scored_df.drop(*FEATURES)


def _evaluate_models(scored_df: DataFrame, eligible_rows: int) -> DataFrame:
    """Evaluate each rule and model from ``_with_model_scores`` on the test set."""
    score_cols = scored_df.drop("transaction_id", "label", "split").columns
    predictions = {
        name.removesuffix("_probability"): holds(col(name) > 0.5) for name in score_cols
    }
    metrics_df = classification_metrics(
        scored_df.filter(col("split") == TEST), "label", predictions
    )
    return metrics_df.select(
        array_position(lit(list(predictions)), col("model"))
        .cast("int")
        .alias("model_no"),
        "model",
        lit(eligible_rows).cast("bigint").alias("eligible_rows"),
        expr("tp + fp + fn + tn AS test_rows"),
        *metrics_df.drop("model").columns,
    )


def _label_and_save_ledger(
    ledger_df: DataFrame,
    writer: Outputs,
    rules: FraudRules,
    settings: Boosting,
    seed: int,
) -> DataFrame:
    """Save the ledger with predicted labels, write a report and return the reloaded table."""
    if _PREDICTION in map(str.lower, ledger_df.columns):
        ledger_df = ledger_df.withColumn(
            _EARLIER_PREDICTION, col(_PREDICTION).try_cast("int")
        )
    transactions_df = ledger_df.drop(_PREDICTION).withColumn(
        "rule_label", flag(any_fraud_rule(rules))
    )
    classifier = fit_trees(
        build_training_set(transactions_df, "rule_label"), settings, seed
    )
    predictions_df = with_prediction(
        classifier.score(transactions_df, "_chance"), _PREDICTION, "_chance"
    )
    is_flagged = col(_PREDICTION) == 1
    fraud_type = when(is_flagged, typology(rules)).when(~is_flagged, "None")
    labelled_df = writer.table(
        "predicted_ledger",
        predictions_df.drop("_chance").withColumn("fraud_type", fraud_type),
    )

    def compute_in_sample_metrics() -> dict | None:
        for label_col in (
            x
            for x in (GROUND_TRUTH_COLUMN, _EARLIER_PREDICTION)
            if x in transactions_df.columns
        ):
            metrics = collect_summary(
                classification_metrics(labelled_df, label_col, {"boosting": is_flagged})
            )
            if any(metrics[key] for key in ("tp", "fp", "fn", "tn")):
                return metrics | {"compared_with": label_col}
        return None

    type_counts_df = labelled_df.filter(is_flagged).groupBy("fraud_type").count()
    in_sample_metrics, type_counts = run_concurrently(
        writer.spark, compute_in_sample_metrics, lambda: collect_rows(type_counts_df)
    )
    type_counts.sort(key=lambda row: (-row["count"], row["fraud_type"]))
    writer.report(in_sample=in_sample_metrics, fraud_types=type_counts)
    return labelled_df


def _train_and_score(
    examples_df: DataFrame, writer: Outputs, settings: Forest | Boosting, seed: int
) -> DataFrame:
    split_df = with_split(examples_df, seed=seed)
    training_set = build_training_set(split_df.filter(col("split") == TRAIN), "label")
    classifier = fit_trees(training_set, settings, seed)
    scored_df = classifier.score(split_df).select(
        "transaction_id", "label", "split", "probability"
    )
    saved_df = writer.table("fraud_scores", with_prediction(scored_df))
    test_df = saved_df.filter(col("split") == TEST)
    metrics_df = classification_metrics(
        test_df, "label", {writer.job: col("prediction") == 1}
    )
    writer.report(**collect_summary(metrics_df), importances=classifier.importances())
    return saved_df
