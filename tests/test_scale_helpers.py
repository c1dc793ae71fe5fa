"""Check that the skew-handling helpers return the same results on every code path."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.support import by
from tradeassay.scaling.quantiles import exact_quantiles
from tradeassay.scaling.ranking import latest
from tradeassay.scaling.skew import (
    attach,
    join_sparse_lookup,
    find_hot_keys,
    filter_by_keys,
)
from tradeassay.scaling.staging import materialize
from tradeassay.scaling.timelines import (
    RangePartitionedTimeline,
    Timeline,
    apply_per_timeline,
)
from tradeassay.session import BROADCAST_BYTES_KEY, run_concurrently, session_settings

QUANTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99, "p100": 1.0}


@pytest.fixture
def skewed(spark):
    """Return 3,000 rows: a third with key 0, a third with a null key, the rest across 100 keys."""
    return spark.range(3_000, numPartitions=40).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0L WHEN 1 THEN id % 100 + 1 END AS key"
    )


def test_materialize_measures_string_size_in_bytes(spark):
    short, long = (
        materialize(spark.range(10).select(lit("é" * length).alias("x")))
        for length in (0, 500)
    )
    assert short.rows == long.rows == 10
    assert long.size - short.size == 10_000


def test_hot_keys_include_null_key(skewed, as_if_huge):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert (hot_keys.rows, hot_keys.figures["slices"]) == (2, 320)


def test_attach_broadcasts_small_lookup(spark, skewed):
    joined_df = attach(skewed, skewed.groupBy("key").count(), ["key"])
    assert (
        "Exchange hashpartitioning"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize(("how", "size"), [("left", 3_000), ("inner", 2_000)])
def test_attach_distributes_hot_keys_evenly_without_dropping_rows(
    spark, skewed, as_if_huge, how, size
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = attach(skewed, skewed.groupBy("key").count(), ["key"], how=how)
        actual = by(joined_df.withColumn("task", spark_partition_id()), "id").values()
    assert len(actual) == size
    assert all(
        row["count"] == {0: 1_000, None: None}.get(row["key"], 10) for row in actual
    )
    assert max(Counter(row["task"] for row in actual).values()) < size / 4


def test_attach_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(2_000, numPartitions=40).select(lit(0).alias("key"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = attach(duplicates_df, duplicates_df.distinct(), ["key"])
        partition_sizes = by(
            joined_df.groupBy(spark_partition_id().alias("task")).count(),
            "task",
            "count",
        )
    assert sum(partition_sizes.values()) == 2_000
    assert max(partition_sizes.values()) < 2_000 / 3


@pytest.mark.parametrize("limit", [0, 500, 4_000, 100_000])
def test_join_sparse_lookup_matches_left_join_at_any_broadcast_threshold(
    spark, skewed, as_if_huge, limit
):
    lookup_df = spark.range(0, 120, 2).selectExpr("id AS key", "-id AS fact")
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        actual = join_sparse_lookup(skewed, lookup_df, ["key"]).collect()
    assert Counter(actual) == Counter(skewed.join(lookup_df, "key", "left").collect())


def test_join_sparse_lookup_avoids_shuffling_unmatched_rows(spark, as_if_huge):
    left_df = spark.range(4_000, numPartitions=4).toDF("key")
    lookup_df = spark.range(0, 4_000, 20).selectExpr("id AS key", "true AS is_named")
    with session_settings(spark, {BROADCAST_BYTES_KEY: 8_000}):
        by_partition = join_sparse_lookup(left_df, lookup_df, ["key"]).groupBy(
            spark_partition_id()
        )
        partition_counts = by_partition.agg(count("*"), count("is_named")).collect()
    assert (
        200
        <= sum(
            row_count for _, row_count, match_count in partition_counts if match_count
        )
        < 240
    )


@pytest.mark.parametrize(
    "timeline", [Timeline(), RangePartitionedTimeline(1), RangePartitionedTimeline(17)]
)
def test_timelines_match_sorted_list_reference(spark, timeline):
    rng = random.Random(3)
    events = [
        {
            "key": rng.choice("aaabc"),
            "time": rng.choice([5, rng.randint(0, 30)]),
            "id": event_id,
        }
        for event_id in range(200)
    ]
    events_df = spark.createDataFrame(pa.Table.from_pylist(events))
    order_by = ("time", "id")
    values = {"sum": col("id")}
    previous = by(timeline.previous(events_df, ["key"], order_by), "id", "previous")
    running_sums = by(
        timeline.running_sums(events_df, ["key"], order_by, values), "id", "sum"
    )
    inclusive_sums, exclusive_sums = (
        by(
            timeline.trailing_sums(
                events_df, "key", order_by, lit(4), values, include_start=include_start
            ),
            "id",
        )
        for include_start in (True, False)
    )
    for key in "abc":
        key_events = sorted(
            (event["time"], event["id"]) for event in events if event["key"] == key
        )
        ids = [event_id for _, event_id in key_events]
        assert [previous[i] and previous[i]["id"] for i in ids] == [None, *ids[:-1]]
        assert [running_sums[i] for i in ids] == list(accumulate(ids))
        for position, (time, event_id) in enumerate(key_events, start=1):
            assert inclusive_sums[event_id]["sum"] == sum(
                i for t, i in key_events[:position] if t >= time - 4
            )
            assert exclusive_sums[event_id]["sum"] == sum(
                i for t, i in key_events[:position] if t > time - 4
            )


def test_only_hot_keys_are_range_partitioned(skewed, as_if_huge):
    def flag_range_partitioned(events_df, timeline):
        return events_df.select(
            "key", lit(isinstance(timeline, RangePartitionedTimeline)).alias("split")
        )

    flags_by_key = by(
        apply_per_timeline(skewed.dropna(), "key", flag_range_partitioned).distinct(),
        "key",
        "split",
    )
    assert flags_by_key == {0: True} | dict.fromkeys(range(1, 101), False)


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark, as_if_huge):
    rng = np.random.default_rng(0)
    groups = {
        "one": [4.0],
        "equal": [9_800.0] * 300,
        "signed": [*rng.normal(0, 1e4, 300), 0.0, -0.0],
        "one band": list(1e6 + rng.uniform(0, 1e-3, 900)),
        "nested": [
            *(1e-200 * rng.uniform(size=200)),
            *(1e-9 * rng.uniform(size=200)),
            1e300,
        ],
    }
    table = pa.table(
        {
            "name": [name for name, values in groups.items() for _ in values]
            + ["one", None],
            "x": [value for values in groups.values() for value in values]
            + [None, 1.0],
        }
    )
    actual = by(
        exact_quantiles(spark.createDataFrame(table), "x", QUANTILES, ["name"]), "name"
    )
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = np.quantile(values, list(QUANTILES.values()))
        assert actual[name]["value_count"] == len(values)
        assert [actual[name][p] for p in QUANTILES] == pytest.approx(
            expected, rel=1e-14, abs=0
        )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10_000, "BroadcastHashJoin"), (5_000, "ShuffledHashJoin"), (10, "SortMergeJoin")],
)
def test_join_strategy_depends_on_measured_size(spark, skewed, limit, join):
    keys_df = spark.range(95, 200).toDF("key")
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        filtered_df = filter_by_keys(keys_df, skewed, ["key"])
        joined_df = (
            attach(skewed, keys_df, ["key"], how="inner").select("key").distinct()
        )
    for result_df in (filtered_df, joined_df):
        assert join in result_df._jdf.queryExecution().executedPlan().toString()
        assert sorted(by(result_df, "key")) == list(range(95, 101))


def test_small_subset_of_large_lookup_is_broadcastable(spark):
    with session_settings(spark, {BROADCAST_BYTES_KEY: 1_000}):
        full_lookup = materialize(spark.range(500))
        assert not full_lookup.broadcastable
        assert full_lookup.narrowed(lambda df: df.filter("id < 5")).broadcastable


def test_latest_returns_most_recent_row_including_nulls(spark):
    versions_df = spark.sql(
        "FROM VALUES (1, 1, 'old'), (1, 2, NULL), (1, 2, NULL) AS t(id, at, x)"
    )
    assert by(latest(versions_df, ["id"], ["at"]), "id") == {
        1: {"id": 1, "at": 2, "x": None}
    }


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
