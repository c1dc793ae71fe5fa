"""Connected components for graphs of any size and topology, using randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tradeassay.scaling.staging import materialize, written
from tradeassay.session import get_rows_per_task


def connected_components(edges_df: DataFrame, iteration: int = 0) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    ``edges_df`` must have two long columns. Each iteration relabels every node with the minimum of
    itself and its neighbours under a new pseudo-random ordering. This shrinks both path and star
    graphs by a constant factor (Bögeholz, Brand and Todor, 2020). Labels are chosen by aggregation
    and applied with a plain join, so the edges of a high-degree node are combined before the
    shuffle or split after it. Once the remaining edge count fits in one task, that task computes
    the components in memory.
    """
    staged_edges = materialize(
        edges_df.toDF("node", "other"), sized=False, keep=written
    )
    edges_df = staged_edges.frame
    if staged_edges.rows <= get_rows_per_task(edges_df.sparkSession):
        return written(
            edges_df.coalesce(1).mapInArrow(
                _resolve_partition_components, "node long, component long"
            )
        )

    endpoints = array("node", "other")
    candidates_df = edges_df.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    labels_df = written(
        candidates_df.select("node", explode("ends").alias("name"))
        .groupBy("node")
        .agg(min_by("name", xxhash64(lit(iteration), "name")).alias("name"))
    )
    contracted_df = (
        edges_df.join(labels_df, "node")
        .join(labels_df.toDF("other", "other_name"), "other")
        .filter("name != other_name")
        .select(least("name", "other_name"), greatest("name", "other_name"))
        .distinct()
    )
    components_df = connected_components(contracted_df, iteration + 1).toDF(
        "name", "component"
    )
    component = coalesce("component", "name").alias("component")
    return written(
        labels_df.join(components_df, "name", "left").select("node", component)
    )


def local_connected_components(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Label each node of an in-memory edge list with the smallest node in its component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "component": nodes[parents]})


def _resolve_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if buffered_batches := list(batches):
        endpoints = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        yield from local_connected_components(*endpoints).to_batches()
