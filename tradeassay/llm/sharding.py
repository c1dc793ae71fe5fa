"""Reproducible shuffling and sharding using a Feistel permutation of global row numbers.

Rows are numbered in sort key order. A seeded permutation maps each row number to a position, which
determines its shard and slot. A row's location can therefore be computed from the seed and row
count, and a new epoch's order needs no additional sort. Everything uses native Column expressions,
so no Python runs on the executors.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tradeassay.llm.rows import add_row_numbers

_FEISTEL_ROUNDS = 4
_ADDED_COLUMNS = ("row_number", "shard", "slot")


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number`` (sorted by ``order_by``), ``shard`` and ``slot`` (index within the shard).

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends on
    the data and seed, not on partitioning. Nulls sort first, and ties are broken by a hash of the
    whole row. Duplicate rows and texts get separate slots and are shuffled like any other row.
    Empty input produces empty output. Existing columns with any of the three output names are
    replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row = col("_row")
    # Salt the sort with the input partition id so identical rows do not all go to one task.
    sorted_df = (
        df.select(struct("*").alias("_row"), spark_partition_id().alias("_origin"))
        .orderBy(
            *(row[name] for name in order_by), xxhash64(row.cast("string")), "_origin"
        )
        .select(row)
    )
    numbered_df, row_count = add_row_numbers(sorted_df, "row_number")
    permuted_df = numbered_df.withColumn(
        "position", permute_index(col("row_number"), row_count, seed)
    )
    return permuted_df.select(
        *(
            row[name].alias(name)
            for name in df.columns
            if name.lower() not in _ADDED_COLUMNS
        ),
        "row_number",
        (col("position") % num_shards).cast("int").alias("shard"),
        _integer_divide(col("position"), num_shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute_index(index: Column, count: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of 0 to ``count - 1``.

    The Feistel network's domain size is the smallest perfect square of at least ``count``. An
    out-of-range result is permuted again until it is in range (cycle walking; Black and Rogaway,
    2002). A walk never revisits a value, so the number of out-of-range values bounds its length.
    There are at most about ``2 * sqrt(count)`` of them, and at most that many indices need a walk.
    """
    radix = math.isqrt(max(count, 1) - 1) + 1
    initial = _feistel(index.cast("long"), radix, seed)
    cycle_walked = aggregate(
        array_repeat(initial, radix * radix - count),
        initial,
        lambda acc, _: when(acc < count, acc).otherwise(_feistel(acc, radix, seed)),
    )
    return when(initial < count, initial).otherwise(cycle_walked)


def _feistel(index: Column, radix: int, seed: int) -> Column:
    left = _integer_divide(index, radix)
    right = index % radix
    for round_index in range(_FEISTEL_ROUNDS):
        offset = pmod(
            xxhash64(lit(seed).cast("long"), lit(round_index), right), lit(radix)
        )
        left, right = right, (left + offset) % radix
    return left * radix + right


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
