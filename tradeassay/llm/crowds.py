"""Exact search for the similarity edges that neighbour comparison misses in dense regions.

A dense region (a "crowd") is usually either one cluster of near-duplicates that is already
connected, or documents that only share a passage. A count filter prunes both cases: a shingle set
can gain an edge only if enough of its shingles occur outside its own component. The few remaining
candidates are compared in blocks with the sets they share regions with. Tasks return only the
component merges, never the matching pairs.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    max_by,
    sort_array,
    transform,
)

from tradeassay.llm.batches import from_list_array
from tradeassay.llm.components import connected_components, local_connected_components
from tradeassay.llm.rows import assign_join_tiles
from tradeassay.llm.shingles import intersection_sizes
from tradeassay.scaling.staging import written

# Target number of sets per block, reduced if their total shingle count exceeds the shingle limit.
_BLOCK_SETS, _BLOCK_SHINGLES = 256, 2**19


def meets_jaccard_threshold(overlap, left_size, right_size, min_percent: int):
    """Check whether the Jaccard similarity is at least ``min_percent``. Accepts columns or arrays."""
    return 100 * overlap >= min_percent * (left_size + right_size - overlap)


def filter_merge_candidates(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Filter ``sets_df`` (node, component, shingles) to sets that may match one in another component.

    A set that shares ``k`` shingles with another is at least as large as the smallest set containing
    each of them. Its size is therefore at least the ``k``-th smallest of these per-shingle minimum
    sizes, which gives an upper bound on the similarity.
    """
    size = F.size("shingles").cast("long").alias("size")
    postings_df = sets_df.select("*", size).select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    shared_shingles_df = written(
        postings_df.groupBy("shingle")
        .agg(
            (F.min("component") < F.max("component")).alias("is_contested"),
            F.min("size").alias("smallest"),
        )
        .filter("is_contested")
    )

    def can_meet_threshold(min_size: Column, index: Column) -> Column:
        overlap = index.cast("long") + 1
        return meets_jaccard_threshold(
            overlap, col("size"), greatest(min_size, overlap), min_percent
        )

    candidates_df = (
        postings_df.join(shared_shingles_df, "shingle")
        .groupBy("node", "size")
        .agg(sort_array(collect_list("smallest")).alias("holders"))
        .filter(array_contains(transform("holders", can_meet_threshold), True))
    )
    return sets_df.join(candidates_df, "node", "left_semi")


def find_missing_edges(sets_df: DataFrame, min_percent: int) -> DataFrame:
    """Return edges that merge the components of all similar sets sharing a region in ``crowds``.

    Sets connected transitively through shared regions are grouped into a ``family``. Only sets
    outside its largest component are probed against the whole group, which avoids comparing the
    largest component with itself.
    """
    families_df = connected_components(sets_df.select("node", explode("crowds"))).toDF(
        "node", "family"
    )
    members_df = written(sets_df.drop("crowds").join(families_df, "node"))
    block_fraction = greatest(
        F.size("shingles") / _BLOCK_SHINGLES, lit(1 / _BLOCK_SETS)
    )
    block_counts_df = written(
        members_df.groupBy("family", "component")
        .agg(F.sum(block_fraction).alias("load"))
        .groupBy("family")
        .agg(
            max_by("component", "load").alias("largest"),
            ceil(F.sum("load") - F.max("load")).alias("probe_blocks"),
            ceil(F.sum("load")).alias("target_blocks"),
        )
        .filter("probe_blocks > 0")
    )
    targets_df = members_df.join(block_counts_df, "family")
    probes_df = targets_df.filter("component != largest")
    return (
        assign_join_tiles(
            probes_df, targets_df, "node", col("probe_blocks"), col("target_blocks")
        )
        .groupBy("family", "probe_block", "target_block")
        .applyInArrow(
            lambda tile: _merge_tile_components(tile, min_percent),
            "node long, component long",
        )
    )


def _merge_tile_components(tile: pa.Table, min_percent: int) -> pa.Table:
    probes = tile.filter(tile["is_probe"])
    targets = tile.filter(pc.invert(tile["is_probe"]))
    left = from_list_array(probes["shingles"])
    right = from_list_array(targets["shingles"])
    sizes = np.diff(left[0])[:, None], np.diff(right[0])
    probe_indices, target_indices = np.nonzero(
        meets_jaccard_threshold(intersection_sizes(left, right), *sizes, min_percent)
    )
    endpoints = (
        probes["component"].to_numpy()[probe_indices],
        targets["component"].to_numpy()[target_indices],
    )
    return local_connected_components(*endpoints)
