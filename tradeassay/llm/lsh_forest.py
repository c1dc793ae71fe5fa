"""Candidate pairs from an LSH forest of MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with a different band of its signature and sorts the labels, so sets with a
long common prefix are adjacent. Sets that share the minimum-length prefix form a bucket (the
``region`` column). In a sparse bucket, all pairs are candidates. In a dense bucket, the prefix is
extended until the neighbours fit in one leaf, so the candidate count is linear in the set count.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tradeassay.scaling.staging import written

_HASH_BYTES = 4
# Buckets with more sets than this are salted so that sorting is spread across tasks.
_SLICE_ROWS = 256
# Number of neighbours from dense buckets that each set is initially compared with.
_NUM_NEAREST_NEIGHBOURS = 2


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. Labels have ``max_depth`` hashes; bucket prefixes have ``min_depth``.

    Two sets of similarity ``s`` share no bucket with probability ``(1 - s**min_depth) ** trees``:
    with the defaults, about 2e-6 at 0.75 and 3e-8 at 0.8.
    """

    trees: int = 24
    min_depth: int = 3
    max_depth: int = 6
    leaf_size: int = 4

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.trees * self.max_depth


def find_neighbourhoods(signatures: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return the neighbourhood of each ``node`` whose ``signature`` shares a bucket with another.

    ``partners`` holds its neighbours in sparse buckets and its nearest ones in dense buckets.
    ``crowds`` holds the (negative) ids of its dense buckets, and ``home`` is the largest bucket.
    ``company`` is their total size, which is highest for the set that the others are variants of.
    """
    is_dense = col("size") > forest.leaf_size
    sparse_neighbours = flatten(collect_list(when(~is_dense, col("neighbours"))))
    dense_neighbours = flatten(collect_list(when(is_dense, col("neighbours"))))
    nearest = F.slice(
        array_distinct(sort_array(dense_neighbours, asc=False)["node"]),
        1,
        _NUM_NEAREST_NEIGHBOURS,
    )
    dense_bucket_size = when(is_dense, col("size"))
    return (
        _add_neighbours(_find_shared_buckets(signatures, forest), forest)
        .groupBy("node")
        .agg(
            array_union(sparse_neighbours["node"], nearest).alias("partners"),
            collect_list(when(is_dense, col("region"))).alias("crowds"),
            max_by("region", dense_bucket_size).alias("home"),
            F.sum(dense_bucket_size).alias("company"),
        )
    )


def candidate_pairs(neighbourhoods: DataFrame) -> DataFrame:
    """Return distinct (``node``, ``other``) candidate pairs.

    Each node is paired with its ``partners`` and with the centre of its largest dense bucket.
    """
    centres = written(
        neighbourhoods.select("node", "company", explode("crowds").alias("home"))
        .groupBy("home")
        .agg(max_by("node", "company").alias("other"))
    )
    centre_pairs = (
        neighbourhoods.select("node", "home")
        .join(centres, "home")
        .select("node", "other")
    )
    return (
        neighbourhoods.select("node", explode("partners").alias("other"))
        .union(centre_pairs.filter("node != other"))
        .select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        .distinct()
    )


def _find_shared_buckets(signatures: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each node's non-singleton buckets (``region``) with ``size`` and label suffix."""
    start = col("tree") * (forest.max_depth * _HASH_BYTES) + 1
    prefix_bytes = forest.min_depth * _HASH_BYTES
    suffix_bytes = (forest.max_depth - forest.min_depth) * _HASH_BYTES
    bucket_hash = xxhash64("tree", substring("signature", start, prefix_bytes))
    tree_index = explode(sequence(lit(0), lit(forest.trees - 1)))
    labels = signatures.select("node", "signature", tree_index.alias("tree")).select(
        "node",
        bitwise_not(shiftrightunsigned(bucket_hash, 1)).alias("region"),
        substring("signature", start + prefix_bytes, suffix_bytes).alias("rest"),
    )
    bucket_sizes = (
        labels.groupBy("region").agg(count("*").alias("size")).filter("size > 1")
    )
    # AQE splits a skewed bucket only if the other join side is materialised, not an aggregation.
    return labels.join(written(bucket_sizes), "region")


def _add_neighbours(labels: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Add ``neighbours``: the (depth, node) of the sets sorted after each set in its leaf."""
    salt = pmod(xxhash64("node", "region"), ceil(col("size") / _SLICE_ROWS))
    window = Window.partitionBy("region", salt).orderBy("rest", "node")
    offsets = range(1, forest.leaf_size + 1)
    successors = array(
        *(lead(struct("rest", "node"), offset).over(window) for offset in offsets)
    )

    def with_depth(successor: Column) -> Column:
        depth = lit(forest.min_depth)
        for extra_depth in range(1, forest.max_depth - forest.min_depth + 1):
            num_bytes = extra_depth * _HASH_BYTES
            prefix = substring("rest", 1, num_bytes)
            successor_prefix = substring(successor.rest, 1, num_bytes)
            depth += (prefix == successor_prefix).cast("int")
        return struct(depth.alias("depth"), successor.node.alias("node"))

    # The leaf starts one level below the first overflowing successor but always keeps the nearest.
    nearest = get("followers", 0)
    overflow = get("followers", forest.leaf_size - 1)
    leaf_depth = least(
        coalesce(overflow.depth + 1, lit(forest.min_depth)), nearest.depth
    )
    return (
        labels.withColumn("followers", successors)
        .withColumn("followers", transform(array_compact("followers"), with_depth))
        .withColumn(
            "neighbours", F.filter("followers", lambda x: x.depth >= leaf_depth)
        )
    )
