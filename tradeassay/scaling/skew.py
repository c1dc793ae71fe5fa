"""Skew-tolerant joins for data where one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
does not apply when rows are joined to their own per-key aggregate, as most detectors do.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from tradeassay.functions.columns import total
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.session import get_broadcast_bytes, get_rows_per_task

# The hot key list is broadcast, so it is capped at this many 16-byte entries. A key beyond the cap
# has at most 1/20,000 of all rows and is left unsalted, like any other key.
_MAX_HOT_KEYS = 20_000
# More salt buckets than this add no parallelism on any cluster.
MAX_SALT_BUCKETS = 100_000
# Several salt buckets can hash to one task, so each holds only this fraction of a task's rows.
_SALT_BUCKET_FRACTION = 0.25
# Each key sets three bits in one 64-bit Bloom filter block, and a broadcast block takes 88 bytes.
# At 24 keys per block the false positive rate is a third, and the filter is no longer worthwhile.
_BITS_PER_KEY = 3
_CELL_BYTES = 88
_MAX_KEYS_PER_CELL = 24


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Staged:
    """Return ``_key_hash`` and salt bucket count (``_slices``) for keys too frequent for one task.

    The ``slices`` metric is the total bucket count. Null keys are treated like any other key.
    """
    rows_per_task = get_rows_per_task(rows.sparkSession)
    bucket_count = least(
        ceil(col("count") / (_SALT_BUCKET_FRACTION * rows_per_task)),
        lit(MAX_SALT_BUCKETS),
    )
    hot_keys = (
        rows.groupBy(xxhash64(*keys).alias("_key_hash"))
        .count()
        .filter(col("count") > rows_per_task)
        .orderBy(desc("count"), "_key_hash")
        .limit(_MAX_HOT_KEYS)
        .select("_key_hash", bucket_count.alias("_slices"))
    )
    return materialize(hot_keys, slices=total("_slices"))


def with_salt_bucket_count(
    rows: DataFrame, keys: Sequence[str], hot_keys: Staged
) -> DataFrame:
    """Add ``_slices``, the number of salt buckets for the row's key (1 unless it is a hot key)."""
    return (
        rows.withColumn("_key_hash", xxhash64(*keys))
        .join(broadcast(hot_keys.frame), "_key_hash", "left")
        .withColumn("_slices", coalesce("_slices", lit(1)))
        .drop("_key_hash")
    )


def attach(
    rows: DataFrame, lookup: DataFrame | Staged, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to ``rows`` (``how`` is left or inner), whatever the size of either side.

    The lookup is measured first and broadcast if it is small enough, which avoids a shuffle.
    Otherwise hot keys are salted across several tasks, and only their lookup rows are replicated
    for each salt. The join keys must have the same types on both sides.
    """
    staged_lookup = lookup if isinstance(lookup, Staged) else materialize(lookup)
    if staged_lookup.broadcastable:
        return rows.join(broadcast(staged_lookup.frame), list(keys), how)

    hot_keys = find_hot_keys(rows, keys)
    bucket_count = col("_slices")
    # Salting by input partition ID spreads even exact duplicates and is stable across task retries.
    salt = pmod(spark_partition_id(), bucket_count)
    all_salts = explode(sequence(lit(0), bucket_count - 1))
    salted_df = (
        with_salt_bucket_count(rows, keys, hot_keys)
        .withColumn("_salt", salt)
        .drop("_slices")
    )
    replicated_lookup = (
        with_salt_bucket_count(staged_lookup.frame, keys, hot_keys)
        .withColumn("_salt", all_salts)
        .drop("_slices")
    )
    return salted_df.join(
        replicated_lookup.hint(staged_lookup.join_hint), [*keys, "_salt"], how
    ).drop("_salt")


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame | Staged, keys: Sequence[str]
) -> DataFrame:
    """Left join like ``attach``, optimised for wide rows with a low match rate.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only
    rows that pass the filter are shuffled; the rest are scanned a second time and skip the shuffle.
    """
    staged_lookup = lookup if isinstance(lookup, Staged) else materialize(lookup)
    block_count = get_broadcast_bytes(rows.sparkSession) // _CELL_BYTES
    if (
        staged_lookup.broadcastable
        or staged_lookup.rows >= block_count * _MAX_KEYS_PER_CELL
    ):
        return attach(rows, staged_lookup, keys)

    block_index = pmod(xxhash64(*keys), lit(block_count))
    bit_positions = (
        pmod(F.hash(*keys, lit(seed)), lit(64)) for seed in range(_BITS_PER_KEY)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = materialize(
        staged_lookup.frame.groupBy(block_index.alias("_cell")).agg(
            bit_or(key_mask).alias("_bits")
        )
    )
    probed_df = rows.withColumn("_cell", block_index).join(
        broadcast(bloom_filter.frame), "_cell", "left"
    )
    might_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    candidate_df, unmatched_df = (
        probed_df.filter(condition).drop("_cell", "_bits")
        for condition in (might_match, ~might_match)
    )
    return attach(candidate_df, staged_lookup, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``rows`` to ``keys_df``. Keys may be skewed in ``keys_df``, but not in ``rows``.

    An incoming batch contains few of a stored table's keys. If they are small enough to broadcast,
    the table is filtered during the scan instead of being shuffled. If the first key is an ID, its
    range is also pushed down to the scan, so a batch of recent IDs skips older row groups.
    """
    first_key = keys[0]
    is_id = isinstance(keys_df.schema[first_key].dataType, (StringType, IntegralType))
    bounds = {"lowest": F.min(first_key), "highest": F.max(first_key)} if is_id else {}
    staged_keys = materialize(keys_df.select(*keys).distinct(), **bounds)
    if is_id:
        rows = rows.filter(
            col(first_key).between(
                staged_keys.figures["lowest"], staged_keys.figures["highest"]
            )
        )
    return rows.join(
        staged_keys.frame.hint(staged_keys.join_hint), list(keys), "left_semi"
    )


def ensure_parallelism(df: DataFrame, id_column: str) -> DataFrame:
    """Repartition a stored table by its unique ID if it has too few partitions to use all cores.

    This is worthwhile before work that costs much more per row than a shuffle, like parsing text.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, id_column)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
