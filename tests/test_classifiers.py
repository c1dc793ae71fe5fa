"""Tests for the train/test split, logistic regression convergence and tree model accuracy."""

import csv
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.sql.functions import desc

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    by,
    make_transaction,
    make_feed_line,
    frame,
    report,
    rows,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from tradeassay.ml import trees
from tradeassay.ml.split import with_split
from tradeassay.ml.trees import (
    Boosting,
    Forest,
    TreeClassifier,
    fit_trees,
    build_training_set,
)
from tradeassay.plans import classifiers, scoring
from tradeassay.session import ROWS_PER_TASK_KEY, session_settings
from tradeassay.sources.files import read_table
from tradeassay.sources.schemas import DEAL_CATEGORICAL_COLUMNS, DEAL_NUMERIC_COLUMNS
from tradeassay.sources.storage import MissingInputError

SMALL_FOREST = Forest(trees=5, depth=4)
SMALL_BOOSTING = Boosting(trees=3)


def is_complete(row):
    return all(
        row[name] is not None
        for name in (*DEAL_NUMERIC_COLUMNS, *DEAL_CATEGORICAL_COLUMNS)
    )


def f1_score(labels, predictions):
    confusion = Counter(zip(labels, predictions))
    return (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
    )


def roc_auc(labels, probs):
    return (np.sign(probs[labels == 1, None] - probs[labels == 0]).mean() + 1) / 2


def test_stratified_split_holds_out_20_percent_per_label(spark, any_data):
    actual = by(classifiers.stratified_split(spark, any_data), "transaction_id")
    assert {txn_id: row["label"] for txn_id, row in actual.items()} == {
        row["transaction_id"]: row["is_fraud_ground_truth"]
        for row in read_table_rows(any_data, "ledger")
        if is_complete(row) and row["is_fraud_ground_truth"] in (0, 1)
    }
    for label in (0, 1):
        split_counts = Counter(
            row["split"] for row in actual.values() if row["label"] == label
        )
        assert split_counts.keys() == {"train", "test"}
        assert abs(split_counts["test"] - split_counts.total() / 5) <= 1


def test_split_depends_on_seed_but_not_on_order_or_partitioning(spark):
    txns_df = spark.range(1_000).selectExpr(
        "string(id) AS transaction_id", "int(id < 100) AS label"
    )

    def get_test_ids(df, seed):
        return set(
            by(with_split(df, seed=seed).filter("split = 'test'"), "transaction_id")
        )

    test_ids = get_test_ids(txns_df, 42)
    assert test_ids == get_test_ids(
        txns_df.orderBy(desc("transaction_id")).repartition(3), 42
    )
    assert len(test_ids & get_test_ids(txns_df, 43)) < len(test_ids) / 2
    assert {int(txn_id) // 100 for txn_id in test_ids} == set(range(10))


def test_logistic_regression_converges_to_minimum_loss(spark, any_data):
    actual = by(classifiers.fraud_logistic(spark, any_data), "transaction_id")
    txns = run_reference_sql("fraud_rule_hits", any_data)
    design = np.array(
        [[1, row["price"], row["structuring"], row["country"]] for row in txns]
    )
    outputs = np.array(
        [list(actual[row["transaction_id"]].values())[1:] for row in txns]
    )
    probs = outputs[:, 3]
    assert (outputs[:, :3] == design[:, 1:]).all()
    assert (outputs[:, 4] == (probs > 0.5)).all()

    theta = np.linalg.lstsq(design, np.log(probs / (1 - probs)))[0]
    ground_truth = np.array([row["is_fraud_ground_truth"] for row in txns], dtype=float)
    is_labelled = np.isin(ground_truth, (0, 1))
    labels = ground_truth[is_labelled].astype(int)
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    gradient = design[is_labelled].T @ (weights * (probs[is_labelled] - labels)) + [
        0,
        *theta[1:],
    ]
    assert gradient == pytest.approx([0] * 4, abs=1e-7)


def test_logistic_regression_returns_nulls_for_single_class(spark, tmp_path):
    (row,) = rows(
        classifiers.fraud_logistic(
            spark, write_tables(tmp_path, ledger=[make_transaction("A")])
        )
    )
    assert (row["probability"], row["prediction"]) == (None, None)


@pytest.mark.parametrize("plan", [classifiers.fraud_forest, classifiers.fraud_boosting])
def test_tree_models_detect_fraud_in_test_set(spark, sample_data, tmp_path, plan):
    actual = by(plan(spark, sample_data, str(tmp_path)), "transaction_id")
    complete_rows = filter(is_complete, read_table_rows(sample_data, "ledger"))
    unlabelled = {row["transaction_id"]: "unlabelled" for row in complete_rows}
    split = by(
        classifiers.stratified_split(spark, sample_data), "transaction_id", "split"
    )
    assert {
        txn_id: row["split"] for txn_id, row in actual.items()
    } == unlabelled | split
    assert all(
        row["prediction"] == (row["probability"] > 0.5) for row in actual.values()
    )

    test_rows = [row for row in actual.values() if row["split"] == "test"]
    labels, probs = (
        np.array([row[col] for row in test_rows]) for col in ("label", "probability")
    )
    f1 = f1_score(labels, probs > 0.5)
    assert f1 >= 0.5
    assert roc_auc(labels, probs) >= 0.8
    assert report(tmp_path, plan.__name__)["f1_score"] == pytest.approx(f1)


@pytest.mark.parametrize("settings", [SMALL_FOREST, SMALL_BOOSTING])
def test_tree_models_score_rare_and_unseen_categories(spark, settings):
    train_rows = [
        make_transaction(f"R{n}", vendor_country=f"Rare {n}") for n in range(400)
    ]
    train_rows += [
        make_transaction(f"F{n}", vendor_country="", is_fraud_ground_truth=1)
        for n in range(100)
    ]
    training_set = build_training_set(
        frame(spark, "ledger", train_rows), "is_fraud_ground_truth"
    )
    classifier = fit_trees(training_set, settings)
    test_rows = [
        make_transaction("seen", vendor_country=""),
        make_transaction("unseen"),
        make_transaction("partial", volume_mt=None),
    ]
    probs = by(
        classifier.score(frame(spark, "ledger", test_rows)),
        "transaction_id",
        "probability",
    )
    assert 0 <= probs["unseen"] < probs["seen"] <= 1
    assert probs["partial"] is None


def test_tree_models_learn_amount_range_and_category_from_large_ledger(spark):
    rng = random.Random(3)
    ledger = []
    for i in range(30_000):
        amount = 10 ** rng.uniform(3, 5)
        commodity = f"Metal {rng.randrange(40)}"
        amount = rng.uniform(9_800, 10_000) if i % 40 == 0 else amount
        is_fraud = int(9_800 <= amount <= 10_000 or commodity == "Metal 7")
        fields = dict(
            total_value_usd=amount, commodity=commodity, is_fraud_ground_truth=is_fraud
        )
        ledger.append(make_transaction(f"T{i}", **fields))
    training_set = build_training_set(
        frame(spark, "ledger", ledger[:25_000]), "is_fraud_ground_truth"
    )
    codes = by(training_set.levels.frame.filter("category = 'commodity'"), "code")
    assert (training_set.count, len(codes)) == (25_000, 40)

    boundary_rows = [
        make_transaction(f"{x}", total_value_usd=float(x))
        for x in (9_300, 9_900, 10_600)
    ]
    for settings in (Boosting(trees=10), Forest(trees=20)):
        test_df = frame(spark, "ledger", ledger[25_000:] + boundary_rows)
        scored_df = fit_trees(training_set, settings).score(test_df)
        flagged = {
            row["transaction_id"]: row["probability"] > 0.5 for row in rows(scored_df)
        }
        assert [flagged.pop(row["transaction_id"]) for row in boundary_rows] == [
            False,
            True,
            False,
        ]
        labels = [
            ledger[int(txn_id[1:])]["is_fraud_ground_truth"] for txn_id in flagged
        ]
        assert f1_score(labels, flagged.values()) > 0.9


def test_boosting_is_unaffected_by_repartition_and_save_load(spark, odd_data, tmp_path):
    ledger_df = read_table(spark, odd_data, "ledger")
    first, second = (
        fit_trees(build_training_set(df, "is_fraud_ground_truth"), SMALL_BOOSTING)
        for df in (ledger_df, ledger_df.repartition(5))
    )
    second.save(spark, str(tmp_path))
    loaded = TreeClassifier.load(spark, str(tmp_path))
    assert_same_rows(rows(loaded.score(ledger_df)), rows(first.score(ledger_df)))
    assert sum(loaded.importances().values()) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        first.save(spark, str(tmp_path))


def test_feed_records_are_scored_by_saved_forest(spark, sample_data, tmp_path):
    ledger = read_table_rows(sample_data, "ledger")
    held_out = {row["transaction_id"]: row for row in ledger[::5] if is_complete(row)}
    lines = [make_feed_line(i, row) for i, row in enumerate(held_out.values())]
    train_rows = [row for row in ledger if row["transaction_id"] not in held_out]

    def predict_feed(dir_name, **tables):
        data_dir = write_tables(tmp_path / dir_name, ledger_feed=lines, **tables)
        scores_df = classifiers.feed_fraud_scores(spark, data_dir, str(tmp_path))
        return by(scores_df, "transaction_id", "prediction")

    predictions = predict_feed("first", ledger=train_rows)
    labels = [held_out[txn_id]["is_fraud_ground_truth"] for txn_id in predictions]
    assert len(predictions) > 0.9 * len(held_out)
    assert f1_score(labels, predictions.values()) >= 0.5
    assert predict_feed("without a ledger") == predictions


def test_benchmark_evaluates_six_models_on_same_test_set(spark, sample_data, tmp_path):
    metrics = rows(classifiers.six_model_benchmark(spark, sample_data, str(tmp_path)))
    names = [
        "price_rule",
        "structuring_rule",
        "country_rule",
        "logistic",
        "forest",
        "boosting",
    ]
    assert [(row["model_no"], row["model"]) for row in metrics] == list(
        enumerate(names, start=1)
    )

    split = by(
        classifiers.stratified_split(spark, sample_data), "transaction_id", "split"
    )
    hits = run_reference_sql("fraud_rule_hits", sample_data)
    test_rows = [row for row in hits if split.get(row["transaction_id"]) == "test"]
    labels = [row["is_fraud_ground_truth"] for row in test_rows]
    for row in metrics:
        assert (row["eligible_rows"], row["test_rows"]) == (len(split), len(test_rows))
        assert (row["tp"] + row["fn"], row["fp"] + row["tn"]) == (
            sum(labels),
            labels.count(0),
        )
    for row, rule in zip(metrics, ("price", "structuring", "country")):
        assert math.isclose(
            row["f1_score"], f1_score(labels, [txn[rule] for txn in test_rows])
        )
    assert all(
        row["f1_score"] >= min_f1 for row, min_f1 in zip(metrics[3:], (0.6, 0.5, 0.5))
    )
    (csv_path,) = (tmp_path / "evaluation").glob("*.csv")
    assert [
        row["model"] for row in csv.DictReader(csv_path.read_text().splitlines())
    ] == names


def test_unlabelled_ledger_falls_back_to_rule_labels(spark, small_data, tmp_path):
    ledger = pq.read_table(f"{small_data}/ledger.parquet").drop_columns(
        "is_fraud_ground_truth"
    )
    pq.write_table(ledger, tmp_path / "ledger.parquet")
    metrics_df = classifiers.six_model_benchmark(
        spark, str(tmp_path), forest=SMALL_FOREST, boosting=SMALL_BOOSTING
    )
    assert [row["precision"] for row in rows(metrics_df)[:4]] == [1.0] * 4


def test_labelling_learns_rules_and_assigns_fraud_types(spark, sample_data, tmp_path):
    actual = by(
        classifiers.predict_and_label(spark, sample_data, str(tmp_path)),
        "transaction_id",
    )
    rule_names = {
        "price": "Over-Invoicing",
        "structuring": "Structuring",
        "country": "Sanction Violation",
    }
    hits = run_reference_sql("fraud_rule_hits", sample_data)
    assert len(actual) == len(hits)
    for hit in hits:
        row, matched = actual[hit["transaction_id"]], [
            rule_names[rule] for rule in rule_names if hit[rule]
        ]
        fraud_types = {
            None: None,
            0: "None",
            1: " + ".join(matched) or "Complex ML Anomaly",
        }
        assert row["rule_label"] == bool(matched)
        assert (row["is_fraud_c"] is not None) == is_complete(hit)
        assert row["fraud_type"] == fraud_types[row["is_fraud_c"]]
    pairs = [(row["rule_label"], row["is_fraud_c"]) for row in actual.values()]
    assert f1_score(*zip(*pairs)) >= 0.7

    saved_df = spark.read.parquet(str(tmp_path / "predicted_ledger"))
    ground_truth = {hit["transaction_id"]: hit["is_fraud_ground_truth"] for hit in hits}
    assert by(saved_df, "transaction_id", "is_fraud_ground_truth") == ground_truth
    counts = [
        row["count"] for row in report(tmp_path, "predict_and_label")["fraud_types"]
    ]
    assert counts == sorted(counts, reverse=True)
    assert sum(counts) == sum(row["is_fraud_c"] == 1 for row in actual.values())


def test_models_learn_suspicious_flag(spark, sample_data, tmp_path):
    model_settings = {"forest": Forest(trees=20), "boosting": Boosting(trees=15)}
    scored = by(
        scoring.score_ledger(spark, sample_data, str(tmp_path)), "transaction_id"
    )
    actual = rows(
        classifiers.scored_flag_benchmark(
            spark, "no tables", str(tmp_path), **model_settings
        )
    )
    assert {row["transaction_id"]: row["suspicious_flag"] for row in actual} == {
        txn_id: row["suspicious_label"] == "Suspicious"
        for txn_id, row in scored.items()
        if is_complete(row)
    }
    test_rows = [row for row in actual if row["split"] == "test"]
    labels = np.array([row["suspicious_flag"] for row in test_rows])
    scored_path = str(tmp_path / scoring.SCORED_LEDGER)
    metrics_df = classifiers.six_model_benchmark(
        spark, "no tables", scored_path=scored_path, **model_settings
    )
    metrics = by(metrics_df, "model")
    for model in model_settings:
        probs = np.array([row[f"{model}_probability"] for row in test_rows])
        assert roc_auc(labels, probs) >= 0.75
        assert metrics[model]["f1_score"] == pytest.approx(
            f1_score(labels, probs > 0.5)
        )


def test_tree_models_share_one_training_set_checkpoint(spark, tmp_path, monkeypatch):
    ledger = [
        make_transaction(f"T{n}", volume_mt=1.0 + n, is_fraud_ground_truth=n // 30)
        for n in range(60)
    ]
    checkpointed_dfs = []
    checkpoint = trees.checkpointed
    monkeypatch.setattr(
        trees, "checkpointed", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )
    metrics_df = classifiers.six_model_benchmark(
        spark,
        write_tables(tmp_path, ledger=ledger),
        forest=SMALL_FOREST,
        boosting=SMALL_BOOSTING,
    )
    assert [row["test_rows"] for row in rows(metrics_df)] == [12] * 6
    assert [df.count() for df in checkpointed_dfs] == [48]


@pytest.mark.parametrize("settings", [SMALL_FOREST, SMALL_BOOSTING])
def test_core_share_caps_training_partitions(spark, monkeypatch, settings):
    ledger = [
        make_transaction(f"T{n}", volume_mt=1.0 + n, is_fraud_ground_truth=n // 30)
        for n in range(60)
    ]
    training_set = build_training_set(
        frame(spark, "ledger", ledger), "is_fraud_ground_truth"
    )
    partition_counts = []
    original_persist = RDD.persist

    def persist_spy(rdd, level):
        partition_counts.append(rdd.getNumPartitions())
        return original_persist(rdd, level)

    monkeypatch.setattr(RDD, "persist", persist_spy)
    with session_settings(spark, {ROWS_PER_TASK_KEY: 5}):
        fit_trees(training_set, settings, core_share=0.5)
    assert max(partition_counts) <= max(spark.sparkContext.defaultParallelism // 2, 1)


def test_labelling_preserves_extra_columns_and_compares_with_previous_labels(
    spark, tmp_path
):
    ledger = make_arrow_table(
        "ledger", [make_transaction("A"), make_transaction("B")]
    ).drop_columns("is_fraud_ground_truth")
    extra_columns = {
        "Desk No.": [7, 8],
        "probability": ["x", None],
        "Is_Fraud_C": [1, 0],
    }
    for name, values in extra_columns.items():
        ledger = ledger.append_column(name, [values])
    pq.write_table(ledger, tmp_path / "ledger.parquet")
    for plan, name in (
        (classifiers.predict_and_label, "predicted_ledger"),
        (scoring.rule_baseline_labels, "labelled_ledger"),
    ):
        plan(spark, str(tmp_path), str(tmp_path), extra_columns=True)
        saved = pq.read_table(tmp_path / name).sort_by("transaction_id").to_pydict()
        assert (saved["Desk No."], saved["probability"]) == ([7, 8], ["x", None])
        plan(spark, str(tmp_path), str(tmp_path))
        assert "Desk No." not in pq.read_table(tmp_path / name).column_names
    metrics = report(tmp_path, "predict_and_label")["in_sample"]
    assert [metrics[name] for name in ("compared_with", "fn", "tn")] == [
        "earlier_is_fraud_c",
        1,
        1,
    ]


def test_feed_upserts_set_and_clear_fraud_labels(spark, tmp_path):
    ledger = [
        make_transaction(f"T{n}", vendor_country="Iran" if n % 2 else "Japan")
        for n in range(40)
    ]
    changes = [
        make_transaction("T0", vendor_country="Iran"),
        make_transaction("T1"),
        make_transaction("N"),
        "a junk line",
    ]
    lines = [make_feed_line(i, change) for i, change in enumerate(changes)]
    ledger.append(make_transaction("U", volume_mt=None))
    data_dir = write_tables(tmp_path, ledger=ledger, ledger_feed=lines)
    result_df = classifiers.relabel_after_feed(
        spark, data_dir, data_dir, settings=SMALL_BOOSTING
    )
    actual = {row[0]: row[1:] for row in result_df.collect()}
    assert [actual[txn_id] for txn_id in ("T0", "T1", "T2", "N", "U")] == [
        ("updated", 1, 0, 1, "Sanction Violation", "raised"),
        ("updated", 0, 1, 0, "None", "cleared"),
        ("unchanged", 0, 0, 0, "None", "same"),
        ("inserted", 0, None, 0, "None", None),
        ("unchanged", 0, None, None, None, None),
    ]
    assert report(tmp_path, "relabel_after_feed")["in_sample"]["accuracy"] == 38 / 40


def test_labelling_writes_nothing_when_input_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError):
        classifiers.predict_and_label(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())


def test_empty_ledger_produces_no_predictions(spark, empty_data):
    for plan in (
        classifiers.fraud_forest,
        classifiers.fraud_logistic,
        classifiers.predict_and_label,
        classifiers.feed_fraud_scores,
        classifiers.relabel_after_feed,
        classifiers.scored_flag_benchmark,
    ):
        assert rows(plan(spark, empty_data)) == []
    metrics = rows(classifiers.six_model_benchmark(spark, empty_data))
    assert [row["f1_score"] for row in metrics] == [0.0] * 6
