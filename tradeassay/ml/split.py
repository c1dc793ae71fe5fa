"""Deterministic train/test split, stratified by the fraud label."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tradeassay.functions.columns import map_lookup
from tradeassay.scaling.quantiles import exact_quantiles

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
SEED = 42


def with_split(
    deals: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column: train or test where ``label`` is 0 or 1, otherwise unlabelled.

    Each transaction id is hashed with the seed, and the lowest hashes per label form the test set.
    The cutoff is an exact quantile, so the test fraction is accurate to one row and independent of
    row order and partitioning. The deals themselves are not shuffled.
    """
    scaled_hash = xxhash64(lit(seed), "transaction_id") / 2.0**63
    is_labelled = col("label").isin(0, 1)
    hashes_df = deals.filter(is_labelled).select("label", scaled_hash.alias("draw"))
    cutoffs = exact_quantiles(
        hashes_df, "draw", {"cut": test_fraction}, by=["label"]
    ).collect()
    cutoff = map_lookup(
        {row.label: row.cut for row in cutoffs}, col("label"), default=None
    )
    split = (
        when(scaled_hash < cutoff, TEST).when(is_labelled, TRAIN).otherwise(UNLABELLED)
    )
    return deals.withColumn("split", split)
