"""Candidate split thresholds for numeric features, matching MLlib's trees on the same data."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

_MIN_SAMPLE_ROWS = 10_000


def compute_cut_points(
    df: DataFrame, numeric_columns: Sequence[str], n_rows: int, max_bins: int, seed: int
) -> list[np.ndarray]:
    """Return ascending cut points that split each column into bins of similar total ``weight``.

    As in MLlib, they are estimated from a seeded sample of the ``n_rows`` input rows. The target
    sample size is the number of bins squared, with a minimum of ``_MIN_SAMPLE_ROWS``.
    """
    n_bins = min(max_bins, n_rows)
    fraction = min(max(n_bins**2, _MIN_SAMPLE_ROWS) / n_rows, 1.0)
    expected_samples = fraction * n_rows

    def compute_feature_cuts(key: tuple, value_counts: pa.Table) -> pa.Table:
        values = value_counts["col"].to_numpy()
        counts = value_counts["weight"].to_numpy()
        if (zero_count := expected_samples - counts.sum()) > 0.5:
            values = np.append(values, 0.0)
            counts = np.append(counts, zero_count)
        order = np.argsort(values)
        values = values[order]
        cumulative_counts = counts[order].cumsum().tolist()
        cuts = (values[:-1] + values[1:]) / 2
        if len(cuts) >= n_bins:
            selected_indices = []
            target = expected_samples / n_bins
            for i in range(len(cuts)):
                if abs(cumulative_counts[i] - target) < abs(
                    cumulative_counts[i + 1] - target
                ):
                    selected_indices.append(i)
                    target += expected_samples / n_bins
            cuts = cuts[selected_indices]
        return pa.table({"pos": pa.repeat(key[0], len(cuts)), "cut": cuts})

    cut_rows = (
        _sample_like_mllib(df.select("weight", *numeric_columns), fraction, seed)
        .select("weight", posexplode(array(*numeric_columns)))
        .filter(col("col") != 0)
        .groupBy("pos", "col")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("pos")
        .applyInArrow(compute_feature_cuts, "pos int, cut double")
        .collect()
    )
    return [
        np.sort([cut for pos, cut in cut_rows if pos == i])
        for i in range(len(numeric_columns))
    ]


def _sample_like_mllib(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as MLlib for this seed. ``DataFrame.sample`` would select other rows."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.toJavaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )
