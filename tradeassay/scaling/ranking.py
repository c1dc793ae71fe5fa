"""Latest-record and top-N selection per group, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire latest row according to ``order_by``.

    Partial aggregation means each task emits one candidate per key, regardless of how many
    versions or duplicates it reads.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_columns), struct(*order_by)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "_newest.*")
        .select(df.columns)
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``rank_column``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most
    ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)
