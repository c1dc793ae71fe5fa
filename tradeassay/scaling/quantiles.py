"""Distributed quantiles without sorting the data or collecting a group's values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, and
``percentile_approx`` sends that task a large sketch from every other task. Here, a first pass
builds a histogram of narrow logarithmic buckets to locate each target rank, which is usually
accurate enough for an estimate. Further passes refine only those buckets, splitting them until
their distinct values can be enumerated; one such pass is typical. Only counts are shuffled, so
results do not depend on the input partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    log1p,
    signum,
    when,
    zeroifnull,
)

from tradeassay.functions.columns import all_not_null
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import Staged, materialize
from tradeassay.session import get_rows_per_task

# Buckets are about 0.1% wide; 1.5 million of them cover all finite doubles.
_BUCKETS_PER_LOG_UNIT = 1024
_BINS_PER_SPLIT = 4096


def exact_quantiles(
    rows: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``value_count`` and a linearly interpolated quantile per named fraction.

    Rows with a null value or group key are ignored. Without ``by``, always returns exactly one row.
    """
    return estimated_quantiles(rows, column, fractions, by, rank_error=0.0)


def estimated_quantiles(
    rows: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate ``exact_quantiles``, with each rank within ``rank_error * value_count``."""
    bucketed_df = _assign_buckets(rows, column, by)
    has_multiple_values = col("low") < col("high")
    exceeds_rank_error = has_multiple_values & (
        col("offset") > rank_error * col("value_count")
    )
    is_oversized = has_multiple_values & (
        col("size") > get_rows_per_task(rows.sparkSession)
    )

    searches = _init_rank_searches(bucketed_df, list(fractions.values()), by)
    while True:
        staged_searches = materialize(
            searches.withColumn("crowded", is_oversized),
            too_far=count_if(exceeds_rank_error),
            crowded=count_if("crowded"),
        )
        if not staged_searches.figures["too_far"]:
            return _aggregate_quantiles(staged_searches.frame, fractions, by)
        searches = _narrow_rank_searches(bucketed_df, staged_searches, by)
        if not staged_searches.figures["crowded"]:
            return _aggregate_quantiles(searches, fractions, by)


def _assign_buckets(rows: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Return each row's group keys, ``value`` and logarithmic bucket index (``band``)."""
    value = col(column).cast("double")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    non_null_df = rows.filter(all_not_null([*by, column]))
    return non_null_df.select(*by, value.alias("value"), bucket.alias("band"))


def _build_bucket_histogram(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    value_count = F.sum("size").over(Window.partitionBy(*by))
    return _build_histogram(bucketed_df, by, "band").withColumn(
        "value_count", value_count
    )


def _init_rank_searches(
    bucketed_df: DataFrame, fractions: Sequence[float], by: Sequence[str]
) -> DataFrame:
    """Locate each target ``rank`` as an ``offset`` into a bucket's ``size`` values in low..high."""
    ranks = [
        round_fn(_quantile_position(fraction))
        for fraction in fractions
        for round_fn in (floor, ceil)
    ]
    searches = _build_bucket_histogram(bucketed_df, by).withColumn(
        "rank", explode(array_distinct(array(*ranks)))
    )
    return _find_bin_at_offset(searches.withColumn("offset", col("rank")))


def _narrow_rank_searches(
    bucketed_df: DataFrame, searches: Staged, by: Sequence[str]
) -> DataFrame:
    """Narrow each search range using equal-width bins if oversized, else its distinct values."""
    value = col("value")
    low = col("low")
    high = col("high")
    equal_width_bin = floor((value - low) / (high - low) * _BINS_PER_SPLIT)
    candidates = (
        attach(bucketed_df, searches, [*by, "band"], how="inner")
        .filter(value.between(low, high))
        .withColumn("cell", when(col("crowded"), equal_width_bin).otherwise(value))
    )
    histogram = _build_histogram(
        candidates, [*by, "value_count", "rank", "band", "offset"], "cell"
    )
    return _find_bin_at_offset(histogram).drop("cell")


def _build_histogram(df: DataFrame, keys: Sequence[str], bin_column: str) -> DataFrame:
    """Return each bin's count, min and max, plus the total count of preceding bins (``before``)."""
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(bin_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.groupBy(*keys, bin_column)
        .agg(
            count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .withColumn("before", F.sum("size").over(cumulative_window) - col("size"))
    )


def _find_bin_at_offset(histogram: DataFrame) -> DataFrame:
    offset = col("offset")
    bin_offsets = histogram.withColumn("offset", offset - col("before")).drop("before")
    return bin_offsets.filter((offset >= 0) & (offset < col("size")))


def _aggregate_quantiles(
    searches: DataFrame, fractions: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    return searches.groupBy(*by).agg(
        zeroifnull(F.max("value_count")).alias("value_count"),
        *(
            _interpolate_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )


def _quantile_position(fraction: float) -> Column:
    return (col("value_count") - 1) * float(fraction)


def _interpolate_quantile(fraction: float) -> Column:
    position = _quantile_position(fraction)
    lower = F.max(when(col("rank") == floor(position), col("low")))
    upper = F.max(when(col("rank") == ceil(position), col("low")))
    return lower + (upper - lower) * F.max(position - floor(position))
