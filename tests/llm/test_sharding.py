"""Sharding is balanced, contiguous and deterministic, and runs without Python UDFs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import sort_rows, table
from tests.support import by
from tradeassay.llm.sharding import assign_shards, permute_index, write_shards


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1000, 10_001])
def test_cycle_walking_produces_a_permutation(spark, count):
    permuted = (
        spark.range(count).select(permute_index(col("id"), count, seed=3)).collect()
    )
    assert sorted(index for (index,) in permuted) == list(range(count))


def test_indices_beyond_32_bits_stay_in_range_and_unique(spark):
    count = 30_000_000_001
    permuted = (
        spark.range(count - 1000, count)
        .select(permute_index(col("id"), count, 0))
        .collect()
    )
    assert len({index for (index,) in permuted if 0 <= index < count}) == 1000


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs = spark.range(2000).select((3 * col("id")).alias("doc_id"))
    sharded_df = assign_shards(docs, 8)
    assignments = by(sharded_df, "doc_id")
    assert all(row["row_number"] == doc_id // 3 for doc_id, row in assignments.items())
    assert by(assign_shards(docs.repartition(5), 8), "doc_id") == assignments
    reseeded = by(assign_shards(docs, 8, seed=1), "doc_id")
    assert sum(reseeded[doc_id] == row for doc_id, row in assignments.items()) < 10
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_duplicate_and_null_rows_get_unique_slots(spark, tmp_path):
    input_rows = [(1, "same")] * 30 + [
        (None, None),
        (None, ""),
        (2, "x" * 2_000_000),
        (2, "other"),
    ]
    sharded_df = assign_shards(table(spark, "documents", input_rows), 4)
    actual = map(tuple, sharded_df.select("doc_id", "text").collect())
    assert sort_rows(actual) == sort_rows(input_rows)
    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in enumerate([9, 9, 8, 8]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))
