"""Exact top-k maximum inner product search using Fagin's threshold algorithm.

Vectors and queries are partitioned into blocks, and each pair of blocks is searched in one task.
The task builds one sorted list of vectors per dimension. Queries scan these lists in parallel,
score each vector the first time it is seen, and stop once the upper bound at the current depth
falls below their k-th best score. Queries are batched so that each step is a single matrix
multiplication. The per-block results are then merged for each query.

Early termination depends on the data: the search stops quickly when a few vectors or dimensions
dominate, but scans nearly every vector when the data is random and high-dimensional.
"""

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    format_string,
    lit,
    raise_error,
    transform,
    when,
)

from tradeassay.llm.batches import from_list_array
from tradeassay.llm.rows import assign_join_tiles
from tradeassay.scaling.ranking import get_top_n_per_group
from tradeassay.scaling.staging import Staged, materialize, written

# The scan depth grows by this factor at each step, so a search needs few array operations.
_DEPTH_GROWTH = 3
_INITIAL_DEPTH = 16
# Queries per batch, chosen so that the scores for one step fit in the CPU cache.
_QUERY_BATCH_SIZE = 128
# Sentinel for no match. In every fixed-width score dtype, it is exact and below all valid scores.
_NO_SCORE = -(2**63)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    scale: int = 256,
    block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component ``x``
    is quantised to the integer ``floor(scale * x)``, so scores are exact. Ranks start at 1 and ties
    go to the smaller id. A query never matches its own id, and a query with fewer than ``k``
    candidates returns all of them.

    Rows with a null id, vector or component, or with a non-finite component, are dropped. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the greatest quantised vector.
    Large components are also scored exactly. The search fails only if a returned score overflows
    64 bits or ``scale * x`` overflows a double.

    Each task holds about ``block_rows`` vectors and as many queries. Nothing is broadcast.
    """
    staged_queries = _quantise_embeddings(queries, scale)
    staged_vectors = _quantise_embeddings(vectors, scale)
    block_counts = (
        lit(max(math.ceil(side.rows / block_rows), 1))
        for side in (staged_queries, staged_vectors)
    )
    candidates_df = (
        assign_join_tiles(
            staged_queries.frame, staged_vectors.frame, "vec_id", *block_counts
        )
        .groupBy("probe_block", "target_block")
        .applyInArrow(
            lambda tile: _search_tile(tile, k),
            "query_id long, vec_id long, score long, overflow long",
        )
    )
    order_by = [desc("overflow"), desc("score"), "vec_id"]
    top_k_df = get_top_n_per_group(candidates_df, ["query_id"], order_by, k, "rank")
    error_message = format_string(
        "The score of vectors %d and %d exceeds 64 bits.", "query_id", "vec_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    return top_k_df.select("query_id", "rank", "vec_id", score.alias("score"))


class TopKResult(NamedTuple):
    """Matches ordered by query and rank, with the number of query-row pairs scored."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    scored: int


class SortedListIndex:
    """An index over a block of vectors, with ascending and descending lists per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ascending = np.argsort(np.ascontiguousarray(vectors.T)).astype(np.int32)
        self.lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> TopKResult:
        """Return each query's top ``k`` rows, skipping its excluded row. Earlier rows win ties."""
        n_vectors, n_dims = self.vectors.shape
        rows = np.zeros((len(queries), k), np.intp)
        scores = np.full(rows.shape, _score_sentinel(queries), queries.dtype)
        active = np.arange(len(queries))
        seen = np.zeros(n_vectors, bool)
        prev_depth, depth, n_scored = 0, _INITIAL_DEPTH, 0
        while len(active) and not seen.all():
            active_queries = queries[active]
            prev_seen = seen.copy()
            descending = active_queries >= 0
            scanned = self.lists[:, :, prev_depth:depth]
            seen[
                scanned[np.stack([~descending.all(axis=0), descending.any(axis=0)])]
            ] = True
            new_rows = np.flatnonzero(seen != prev_seen)
            new_scores = active_queries @ self.vectors[new_rows].T
            new_scores[excluded_rows[active, None] == new_rows] = _score_sentinel(
                new_scores
            )
            n_scored += new_scores.size
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )

            low, high = self.vectors[scanned[:, :, -1], np.arange(n_dims)]
            upper_bounds = (active_queries * np.where(descending, high, low)).sum(
                axis=1
            )
            # An unseen row whose score equals the upper bound could still win a tie.
            active = active[scores[active, -1] <= upper_bounds]
            prev_depth, depth = depth, depth * _DEPTH_GROWTH
        matched = np.nonzero(scores > _score_sentinel(scores))
        int_scores = scores[matched].astype(
            object if scores.dtype == object else np.int64
        )
        return TopKResult(matched[0], rows[matched], int_scores, n_scored)


def _quantise_embeddings(df: DataFrame, scale: int) -> Staged:
    def safe_floor(x: Column) -> Column:
        # Spark's floor saturates at the maximum long, and doubles this large are already integers.
        return when(F.abs(x) < 2.0**53, floor(x).cast("double")).otherwise(x)

    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = transform(components, lambda x: safe_floor(x * scale))
    deduplicated_df = (
        df.filter(col("vec_id").isNotNull() & all_finite)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )
    return materialize(deduplicated_df, sized=False, keep=written)


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    vectors = _to_padded_matrix(tile["vector"])
    is_query = tile["is_probe"].to_numpy()
    # Search large-magnitude vectors separately, so only their pairs need arbitrary precision.
    is_large = np.abs(vectors).max(axis=1) >= math.sqrt(2**62 / vectors.shape[1])
    masks = ((side & ~is_large, side & is_large) for side in (is_query, ~is_query))
    matches = [np.empty((4, 0), np.int64)]
    for query_mask, vector_mask in product(*masks):
        if query_mask.any() and vector_mask.any():
            matrices = _cast_to_exact_dtype(vectors[query_mask], vectors[vector_mask])
            matches += _iter_top_k_matches(
                ids[query_mask], ids[vector_mask], *matrices, k
            )
    return pa.table(
        list(np.hstack(matches)), ["query_id", "vec_id", "score", "overflow"]
    )


def _iter_top_k_matches(
    query_ids: np.ndarray,
    vector_ids: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[np.ndarray]:
    """Yield query ids, vector ids, scores and the sign of any 64-bit overflow per query batch."""
    index = SortedListIndex(vectors)
    excluded_rows = (
        pc.index_in(query_ids, pa.array(vector_ids)).fill_null(-1).to_numpy()
    )
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        result = index.search(queries[batch], k, excluded_rows[batch])
        scores = np.clip(result.scores, -(2**63), 2**63 - 1)
        pairs = query_ids[batch][result.queries], vector_ids[result.rows]
        yield np.array([*pairs, scores, np.sign(result.scores - scores)], np.int64)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert the vectors to a matrix, zero-padding them to the same length."""
    offsets, components = from_list_array(vectors)
    n_dims = max(pc.max(pc.list_value_length(vectors)).as_py(), 1)
    matrix = np.zeros((len(vectors), n_dims))
    matrix[np.arange(n_dims) < np.diff(offsets)[:, None]] = components
    return matrix


def _cast_to_exact_dtype(*matrices: np.ndarray) -> list[np.ndarray]:
    """Cast queries and vectors to the fastest dtype that keeps their inner products exact."""
    score_bound = (
        math.prod(int(np.abs(matrix).max(initial=1)) for matrix in matrices)
        * matrices[0].shape[1]
    )
    if score_bound >= 2**63:
        return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else np.int64
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _score_sentinel(scores: np.ndarray) -> float:
    return -math.inf if scores.dtype == object else _NO_SCORE


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's top k. Overwrites ``new_scores`` in place."""
    (n_queries, k), all_rows, all_scores = rows.shape, [rows], [scores]
    for _ in range(min(k, len(new_rows))):
        max_indices = np.arange(n_queries), new_scores.argmax(axis=1)
        all_rows.append(new_rows[max_indices[1]])
        all_scores.append(new_scores[max_indices])
        new_scores[max_indices] = _score_sentinel(new_scores)
    rows = np.column_stack(all_rows)
    scores = np.column_stack(all_scores)
    order = np.lexsort((-rows, scores))[:, ::-1][:, :k]
    return np.take_along_axis(rows, order, axis=1), np.take_along_axis(
        scores, order, axis=1
    )
