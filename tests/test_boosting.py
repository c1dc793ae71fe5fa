"""Gradient boosting on packed blocks matches MLlib and caches only a few bytes per row."""

import pickle
import subprocess
import sys
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, rand, randn, when

from tradeassay.ml import boosting
from tradeassay.ml.bins import compute_cut_points
from tradeassay.ml.trees import Boosting, fit_trees, build_training_set
from tradeassay.sources.schemas import DEAL_CATEGORICAL_COLUMNS, DEAL_NUMERIC_COLUMNS


def cached_bytes(spark):
    storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {info.id(): info.memSize() + info.diskSize() for info in storage_info}


@pytest.mark.parametrize(
    ("count", "weights"), [(6_000, (1.0, 1.0)), (24_000, (0.75, 1.5))]
)
def test_model_matches_mllib(spark, count, weights):
    label = (col("id") % 3 == 0).cast("int")
    train_df = spark.range(count, numPartitions=3).select(
        label.alias("label"),
        when(label == 1, weights[1]).otherwise(weights[0]).alias("weight"),
        (randn(1_000) + label).alias("price"),
        F.round(randn(2_000) * (1 + label)).alias("lots"),
        (floor(rand(3_000) * (7 - 2 * label)) * 3 % 7).alias("code"),
    )
    feature_names = ["price", "lots", "code"]
    feature_cols = list(map(col, feature_names))
    train_df = train_df.withColumn(
        "features", array_to_vector(array(*feature_cols))
    ).checkpoint()

    cut_points = dict(
        zip(
            feature_names,
            compute_cut_points(train_df, feature_names, count, max_bins=32, seed=7),
        )
    )
    params = dict(rounds=34, depth=2, rate=0.1, subsample=0.8, weights=weights, seed=7)
    model = boosting.boost(train_df, cut_points, **params)
    mllib_model = GBTClassifier(
        maxIter=34,
        maxDepth=2,
        stepSize=0.1,
        subsamplingRate=0.8,
        weightCol="weight",
        seed=7,
    ).fit(train_df)
    abs_error = F.abs(
        vector_to_array(col("probability"))[1] - model.chance(feature_cols)
    )
    assert mllib_model.transform(train_df).select(F.max(abs_error)).first()[0] < 1e-9
    assert np.allclose(model.importances(), mllib_model.featureImportances.toArray())


def test_training_cache_is_compact_and_unpersisted_after_fit(spark, monkeypatch):
    transactions = spark.range(50_000).select(
        col("id").cast("string").alias("transaction_id"),
        *(rand(i * 1_000).alias(name) for i, name in enumerate(DEAL_NUMERIC_COLUMNS)),
        *(
            (col("id") % 9).cast("string").alias(name)
            for name in DEAL_CATEGORICAL_COLUMNS
        ),
        (col("id") % 9 < 2).cast("int").alias("fraud"),
    )
    existing_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    cache_sizes = []

    def get_training_cache_bytes():
        return sum(
            size
            for rdd_id, size in cached_bytes(spark).items()
            if rdd_id not in existing_rdd_ids
        )

    monkeypatch.setattr(
        boosting.RDD,
        "reduce",
        with_measurement(boosting.RDD.reduce, get_training_cache_bytes, cache_sizes),
    )
    fit_trees(build_training_set(transactions, "fraud"), Boosting(trees=4))
    assert 0 < max(cache_sizes) < 30 * 50_000
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= existing_rdd_ids


def test_block_histogram_peak_memory_is_bounded():
    rng = np.random.default_rng(1)
    cut_points = [np.linspace(0, 1, 511)] * 7
    columns = [
        rng.integers(2, size=120_000),
        *rng.random((7, 120_000)),
        np.ones(120_000, int),
    ]
    batches = pa.table(columns, names=list("abcdefghi")).to_batches(10_000)
    root = boosting.Node()
    boosting_round = boosting._BoostingRound((), [512] * 7, (1, 1), is_first=False)
    total_count, peaks = 0, []
    for packed in boosting._pack_blocks(iter(batches), cut_points, rounds=1):
        block = pickle.loads(packed["block"][0].as_py())
        tracemalloc.start()
        total_count += boosting_round._tallies(root, [root], block)[0, 0].sum()
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert total_count == 7 * 120_000
    assert max(peaks) < 4 * 2**20


def test_rows_with_the_same_leaves_share_one_stored_margin():
    values = np.random.default_rng(1).random(30_000)
    ones = np.ones(30_000, int)
    batch = pa.record_batch([ones, values, ones], names=["label", "value", "draws"])
    (packed,) = boosting._pack_blocks(iter([batch]), [np.array([0.5])], rounds=2)
    stump = boosting.Node(children=[boosting.Node(-0.25), boosting.Node(0.75)])
    block = boosting._update_margins(pickle.loads(packed["block"][0].as_py()), [stump])
    assert len(pickle.dumps(block)) < 4 * 30_000
    assert (block.margins[block.places] == np.where(values > 0.5, 0.75, -0.25)).all()


def test_worker_gc_skips_library_objects_but_collects_new_cycles():
    root = boosting.Node()
    boosting_round = boosting._BoostingRound((), [2], (1, 1), is_first=True)
    worker_script = """
import gc, pickle, sys
task = pickle.load(sys.stdin.buffer)
task()
assert len(gc.get_objects()) < 1_000
cycles = [[] for _ in range(50_000)]
cycles.append(cycles)
task()
del cycles
assert gc.collect() >= 50_000
"""
    task = cloudpickle.dumps(lambda: list(boosting_round._summed(root, [root], [])))
    subprocess.run(
        [sys.executable, "-c", worker_script], input=task, check=True, timeout=120
    )


def test_categorical_and_numeric_feature_pair_packs_into_two_bytes():
    _, _, _, blocks = make_packed_rows([512, 512, 512, 512, 44, 17, 8], 30_000)
    assert len(pickle.dumps(blocks)) < 10 * 30_000


def test_rows_with_the_same_label_and_leaves_share_one_residual(monkeypatch):
    _, _, _, blocks = make_packed_rows([512, 8], 30_000)
    stump = boosting.Node(left=99, children=[boosting.Node(-0.25), boosting.Node(0.75)])
    root = boosting.Node()
    boosting_round = boosting._BoostingRound([stump], [512, 8], (1, 1), is_first=False)
    input_sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np, "exp", lambda x: input_sizes.append(len(x)) or original_exp(x)
    )
    boosting_round._tallies(root, [root], *blocks)
    assert input_sizes == [4]


@pytest.mark.parametrize("depth", [0, 3, 9])
@pytest.mark.parametrize(
    "widths", [[512, 511, 44, 8, 300], [256, 1], [70_000, 255, 257], [5]]
)
def test_histograms_match_row_level_sums(widths, depth):
    labels, bins, subsample_masks, blocks = make_packed_rows(widths, 131_000)
    rng = np.random.default_rng(2)
    prior_trees = [make_random_tree(rng, widths, depth) for _ in range(3)]
    root = make_random_tree(rng, widths, 2)
    boosting_round = boosting._BoostingRound(prior_trees[2:], widths, (1, 3), False)
    target_leaves = [root.children[1].children[0], root.children[0].children[1]]
    histograms = boosting_round._tallies(
        root,
        target_leaves,
        *(boosting._update_margins(x, prior_trees[:2]) for x in blocks),
    )

    signs = 2 * labels - 1
    margins = sum(predict_tree(tree, bins) for tree in prior_trees)
    residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    for leaf, histogram in zip(target_leaves, histograms, strict=True):
        weights = (
            (1 + 2 * labels)
            * (subsample_masks >> 3 & 1)
            * (predict_tree(root, bins) == leaf.value)
        )
        for terms, sums in zip((weights, weights * residuals), histogram, strict=True):
            by_feature = [
                np.bincount(bin_ids, terms, num_bins)
                for bin_ids, num_bins in zip(bins, widths)
            ]
            assert np.allclose(sums, np.concatenate(by_feature), rtol=1e-10, atol=1e-7)


def test_scoring_traverses_tree_once_for_multiple_batches(monkeypatch):
    stump = boosting.Node(children=[boosting.Node(-0.25), boosting.Node(0.75)])
    model = boosting.BoostedTrees([np.array([0.5])], [stump])
    traversals = []
    monkeypatch.setattr(
        boosting.Node, "leaves", with_measurement(boosting.Node.leaves, int, traversals)
    )
    probabilities = pa.chunked_array(model._chances([[pa.array([0.0, 1.0])]] * 20))
    assert (probabilities.to_numpy() > 0.5).tolist() == [False, True] * 20
    assert len(traversals) == 2


def test_predictions_from_two_models_stay_aligned_with_input_rows(spark):
    stump = boosting.Node(children=[boosting.Node(-0.25), boosting.Node(0.75)])
    feature, match_counts = col("id") % 7, []
    for cut_point in (1.5, 4.5):
        probability = boosting.BoostedTrees([np.array([cut_point])], [stump]).chance(
            [feature]
        )
        match_counts.append(count_if((probability > 0.5) == (feature > cut_point)))
    df = spark.range(450_000, numPartitions=3).filter(col("id") < 155_000)
    assert tuple(df.select(*match_counts).first()) == (155_000, 155_000)


def make_packed_rows(widths, num_rows):
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=num_rows)
    subsample_masks = rng.integers(16, size=num_rows)
    bins = [rng.integers(num_bins, size=num_rows) for num_bins in widths]
    table = pa.table(
        {str(i): column for i, column in enumerate([labels, *bins, subsample_masks])}
    )
    cut_points = [np.arange(num_bins - 1) + 0.5 for num_bins in widths]
    packed = boosting._pack_blocks(iter(table.to_batches(10_000)), cut_points, rounds=4)
    return (
        labels,
        bins,
        subsample_masks,
        [pickle.loads(batch["block"][0].as_py()) for batch in packed],
    )


def make_random_tree(rng, widths, depth):
    if not depth:
        return boosting.Node(rng.normal())
    feature = int(rng.integers(len(widths)))
    split_bin = int(rng.integers(widths[feature]))
    children = [make_random_tree(rng, widths, depth - 1) for _ in range(2)]
    return boosting.Node(feature=feature, left=split_bin, children=children)


def predict_tree(tree, bins):
    if not tree.children:
        return tree.value
    child_predictions = (predict_tree(child, bins) for child in tree.children)
    return np.where(bins[tree.feature] <= tree.left, *child_predictions)


def with_measurement(func, measure, measurements):
    def wrapper(*args):
        result = func(*args)
        measurements.append(measure())
        return result

    return wrapper
