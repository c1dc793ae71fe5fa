"""Tests for the random forest: split parity with MLlib, bootstrap sampling and cache size."""

from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, rand, spark_partition_id

from tests.support import by, make_transaction, frame
from tests.test_boosting import cached_bytes
from tradeassay.ml import forest
from tradeassay.ml.trees import Forest, TreeClassifier, fit_trees, build_training_set
from tradeassay.sources.schemas import DEAL_CATEGORICAL_COLUMNS, DEAL_NUMERIC_COLUMNS

SPLIT_THRESHOLDS = {
    "price": np.arange(299) + 0.5,
    "lots": np.arange(19) + 0.5,
    "code": np.arange(6) + 0.5,
}
SETTINGS = dict(depth=5, min_leaf_rows=40, weights=(0.75, 1.5), seed=7)


def make_labelled_rows(spark, num_rows, partitions):
    label = (col("id") % 3 == 0).cast("int")
    return spark.range(num_rows, numPartitions=partitions).select(
        label.alias("label"),
        floor(rand(1_000) ** (1 + label) * 300).alias("price"),
        floor(rand(2_000) ** (2 - label) * 20).alias("lots"),
        (floor(rand(3_000) * (7 - label)) * 3 % 7).alias("code"),
    )


def test_tree_matches_mllib_on_same_bootstrap_sample(spark):
    train_df = make_labelled_rows(spark, 9_000, partitions=3)
    model = forest.grow_forest(train_df, SPLIT_THRESHOLDS, trees=1, **SETTINGS)

    indices = [
        3_000 * n + np.repeat(*forest._sample(3_000, 7, 1, 0, n, 0)) for n in range(3)
    ]
    sample_df = spark.createDataFrame(
        train_df.toArrow().take(np.concatenate(indices))
    ).withColumns(
        {
            "features": array_to_vector(array(*SPLIT_THRESHOLDS)),
            "weight": 0.75 * (1 + col("label")),
        }
    )
    mllib_model = DecisionTreeClassifier(
        maxDepth=5, maxBins=300, minInstancesPerNode=40, weightCol="weight"
    ).fit(sample_df)
    abs_error = F.abs(
        vector_to_array(col("probability"))[1]
        - model.chance(list(map(col, SPLIT_THRESHOLDS)))
    )
    assert mllib_model.depth == 5
    assert mllib_model.transform(sample_df).select(F.max(abs_error)).first()[0] < 1e-9
    assert np.allclose(model.importances(), mllib_model.featureImportances.toArray())


def test_samples_are_poisson_and_independent():
    sample_counts = np.zeros((3, 200_000), int)
    for row_counts, seed_key in zip(
        sample_counts, [(7, 1, 0, 0, 0), (7, 1, 1, 0, 0), (7, 1, 0, 1, 0)]
    ):
        indices, counts = forest._sample(len(row_counts), *seed_key)
        row_counts[indices] = counts
    frequencies = np.bincount(sample_counts.ravel())[:5] / sample_counts.size
    assert frequencies == pytest.approx(np.exp(-1) / [1, 1, 2, 6, 24], abs=0.003)
    assert np.abs(np.corrcoef(sample_counts) - np.eye(3)).max() < 0.01


def test_batched_split_search_does_not_change_forest(spark, monkeypatch):
    train_df = make_labelled_rows(spark, 3_000, partitions=2)
    expected = forest.grow_forest(train_df, SPLIT_THRESHOLDS, trees=3, **SETTINGS)
    monkeypatch.setattr(forest, "_BINS_PER_SEARCH", 700)
    assert (
        forest.grow_forest(train_df, SPLIT_THRESHOLDS, trees=3, **SETTINGS).to_json()
        == expected.to_json()
    )
    assert len({tree.tobytes() for tree in expected.trees}) == 3


def test_only_smaller_child_of_split_is_counted(spark, monkeypatch):
    price = col("id") % 300
    rows_visited = spark.sparkContext.accumulator(0)
    original_sample = forest._sample
    label = (price.between(5, 9) | (price >= 290)).cast("int")
    train_df = spark.range(6_000, numPartitions=2).select(
        label.alias("label"), price.alias("price")
    )

    def sample_spy(*args, **kwargs):
        indices, counts = original_sample(*args, **kwargs)
        rows_visited.add(len(indices))
        return indices, counts

    monkeypatch.setattr(forest, "_sample", sample_spy)
    model = forest.grow_forest(
        train_df, {"price": SPLIT_THRESHOLDS["price"]}, trees=1, **SETTINGS
    )
    assert train_df.filter(model.chance([col("price")]) != col("label")).count() == 0
    assert 3_000 < rows_visited.value < 6_000


def test_leaf_skipping_and_multi_pass_counting_do_not_change_forest(spark, monkeypatch):
    train_df = make_labelled_rows(spark, 6_000, partitions=3).filter(
        spark_partition_id() != 1
    )
    expected = forest.grow_forest(train_df, SPLIT_THRESHOLDS, trees=3, **SETTINGS)
    monkeypatch.setattr(forest, "_SHARE_WORTH_SKIPPING", 2)
    monkeypatch.setattr(forest, "_BINS_PER_SWEEP", 700)
    assert (
        forest.grow_forest(train_df, SPLIT_THRESHOLDS, trees=3, **SETTINGS).to_json()
        == expected.to_json()
    )


@pytest.mark.parametrize(("kind", "width"), [(np.uint8, 256), (np.uint16, 300)])
def test_split_bitmask_is_correct_for_every_threshold(kind, width):
    split_mask_fn = forest._make_split_mask_fn(np.arange(width).astype(kind)[None])
    for split_bin, side in np.ndindex(width, 2):
        actual = np.unpackbits(split_mask_fn(0, split_bin, side), count=width)
        assert (actual == ((np.arange(width) > split_bin) == side)).all()


def test_training_cache_is_compact_and_unpersisted(spark):
    txns_df = spark.range(50_000).select(
        col("id").cast("string").alias("transaction_id"),
        *(rand(i * 1_000).alias(name) for i, name in enumerate(DEAL_NUMERIC_COLUMNS)),
        *(
            (col("id") % 9).cast("string").alias(name)
            for name in DEAL_CATEGORICAL_COLUMNS
        ),
        (col("id") % 9 < 3 * rand(9_000)).cast("int").alias("fraud"),
    )
    existing_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    cache_sizes = []
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            fit_trees, build_training_set(txns_df, "fraud"), Forest(depth=3)
        )
        while wait([future], timeout=0.05).not_done:
            cache_sizes.append(
                sum(
                    size
                    for rdd_id, size in cached_bytes(spark).items()
                    if rdd_id not in existing_rdd_ids
                )
            )
    assert 0 < max(cache_sizes) < 20 * 50_000
    assert len(future.result().model.trees) == 100
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_forest_is_unaffected_by_repartition_and_save_load(spark, tmp_path):
    txns = [
        make_transaction(f"T{n}", volume_mt=1.0 + n, is_fraud_ground_truth=n // 40)
        for n in range(60)
    ]
    ledger_df = frame(spark, "ledger", txns)
    first, second = (
        fit_trees(
            build_training_set(df, "is_fraud_ground_truth"), Forest(trees=10, depth=2)
        )
        for df in (ledger_df, ledger_df.repartition(5))
    )
    second.save(spark, str(tmp_path))
    loaded = TreeClassifier.load(spark, str(tmp_path))
    probs = by(loaded.score(ledger_df), "transaction_id", "probability")
    assert loaded.model.to_json() == first.model.to_json()
    assert probs == by(first.score(ledger_df), "transaction_id", "probability")
    assert probs["T0"] < 0.5 < probs["T59"]


def test_forest_saved_as_mllib_pipeline_loads_and_scores(spark, tmp_path):
    txns = [
        make_transaction(f"T{n}", volume_mt=1.0 + n, is_fraud_ground_truth=n // 2)
        for n in range(4)
    ]
    ledger_df = frame(spark, "ledger", txns)
    training_set = build_training_set(ledger_df, "is_fraud_ground_truth")
    features = array_to_vector(
        array(*DEAL_NUMERIC_COLUMNS, *[lit(0.0)] * len(DEAL_CATEGORICAL_COLUMNS))
    )
    estimator = RandomForestClassifier(
        featuresCol="_features", numTrees=1, bootstrap=False
    )
    model = Pipeline(stages=[estimator]).fit(
        training_set.deals.withColumn("_features", features)
    )
    TreeClassifier(training_set.levels, model).save(spark, str(tmp_path))
    scored_df = TreeClassifier.load(spark, str(tmp_path)).score(ledger_df)
    assert by(scored_df, "transaction_id", "probability") == {
        "T0": 0,
        "T1": 0,
        "T2": 1,
        "T3": 1,
    }
