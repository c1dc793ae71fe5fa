"""Skew-tolerant window calculations that scale even when one key has a third of all rows.

A window sends all rows of a key to one task, which is the cheapest plan for non-skewed keys. Hot
keys are range-partitioned instead: each partition runs the same window and receives one carry-over
value from the preceding partitions. ``apply_per_timeline`` runs a calculation both ways and unions
the results.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tradeassay.scaling.skew import (
    MAX_SALT_BUCKETS,
    find_hot_keys,
    with_salt_bucket_count,
)
from tradeassay.scaling.staging import checkpointed


class Timeline:
    """Window operations for keys whose rows fit in one task. The sort order must have no ties."""

    def previous(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add ``previous``: the preceding row's sort columns, or null for a key's first row."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumn("previous", lag(struct(*order_by)).over(window))

    def running_sums(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
        values: Mapping[str, Column],
    ) -> DataFrame:
        """Add the cumulative sum per key of each non-null value, including the current row."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return rows.withColumns(
            {name: F.sum(value).over(running_window) for name, value in values.items()}
        )

    def trailing_sums(
        self,
        rows: DataFrame,
        key: str,
        order_by: tuple[str, str],
        lookback: Column,
        values: Mapping[str, Column],
        *,
        include_start: bool,
    ) -> DataFrame:
        """Like ``running_sums`` with ``order_by`` = (time, id), limited to a ``lookback`` interval.

        Each row is added at its own timestamp and subtracted one interval later. This costs one
        sort regardless of the window size, whereas a sliding frame is re-aggregated for every row.
        """
        time_col, id_col = order_by
        is_entry = col("_entering")
        events_df = rows.withColumn("_entering", explode(array(lit(True), lit(False))))
        event_time = when(is_entry, col(time_col)).otherwise(col(time_col) + lookback)
        events_df = events_df.withColumn("_at", event_time)
        deltas = {
            name: when(is_entry, value).otherwise(-value)
            for name, value in values.items()
        }
        tiebreaker = is_entry.desc() if include_start else is_entry.asc()
        sums_df = self.running_sums(
            events_df, [key], ["_at", tiebreaker, id_col], deltas
        )
        return sums_df.filter(is_entry).drop("_entering", "_at")


class RangePartitionedTimeline(Timeline):
    """``Timeline`` operations over range partitions of similar size.

    Only a partition's first key can continue from the previous one, so there are fewer carry-over
    values than partitions, which are capped at ``MAX_SALT_BUCKETS``. This bounds the broadcasts.
    """

    def __init__(self, num_partitions: int):
        self.ranges = min(num_partitions, MAX_SALT_BUCKETS)

    def previous(self, rows, keys, order_by):
        rows = self._cut(rows, keys, order_by)
        range_window = Window.partitionBy(*keys).orderBy("_range")
        carryover_df = (
            rows.groupBy(*keys, "_range")
            .agg(F.max(struct(*order_by)).alias("_carried"))
            .withColumn("_carried", lag("_carried").over(range_window))
        )
        partial_df = super().previous(rows, [*keys, "_range"], order_by)
        return self._continue(
            partial_df, keys, carryover_df, previous=coalesce("previous", "_carried")
        )

    def running_sums(self, rows, keys, order_by, values):
        rows = self._cut(rows, keys, order_by)
        range_window = Window.partitionBy(*keys).orderBy("_range")
        preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_sums = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in values)
        )
        carryover_df = (
            rows.groupBy(*keys, "_range")
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .withColumn(
                "_carried", when(row_number().over(range_window) > 1, prefix_sums)
            )
            .drop(*values)
        )
        partial_df = super().running_sums(rows, [*keys, "_range"], order_by, values)
        sums = {name: col(name) + zeroifnull(f"_carried.{name}") for name in values}
        return self._continue(partial_df, keys, carryover_df, **sums)

    def _cut(
        self, rows: DataFrame, keys: Sequence[str], order_by: Sequence
    ) -> DataFrame:
        """Assign range partition ids. Bounds are sampled, so a checkpoint keeps the ids stable."""
        partitioned_df = rows.repartitionByRange(self.ranges, *keys, *order_by)
        return checkpointed(partitioned_df.withColumn("_range", spark_partition_id()))

    @staticmethod
    def _continue(
        rows: DataFrame, keys: Sequence[str], carryover_df: DataFrame, **columns: Column
    ) -> DataFrame:
        carryover_df = broadcast(carryover_df.filter(col("_carried").isNotNull()))
        joined_df = rows.join(carryover_df, [*keys, "_range"], "left")
        return joined_df.withColumns(columns).drop("_range", "_carried")


def apply_per_timeline(
    rows: DataFrame, key: str, transform: Callable[[DataFrame, Timeline], DataFrame]
) -> DataFrame:
    """Apply ``transform(rows, timeline)`` to every key's rows, handling hot keys separately.

    Non-skewed keys are shuffled once; aggregations and windows on the key reuse that partitioning.
    """
    hot_keys = find_hot_keys(rows, [key])
    if not hot_keys.rows:
        return transform(rows.repartition(key), Timeline())
    tagged_df = with_salt_bucket_count(rows, [key], hot_keys)
    non_skewed_df = (
        tagged_df.filter(col("_slices") == 1).drop("_slices").repartition(key)
    )
    skewed_df = tagged_df.filter(col("_slices") > 1).drop("_slices")
    range_timeline = RangePartitionedTimeline(hot_keys.figures["slices"])
    return transform(non_skewed_df, Timeline()).unionByName(
        transform(skewed_df, range_timeline)
    )
