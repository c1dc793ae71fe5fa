"""Top-k search with the threshold algorithm matches brute-force search."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import table
from tradeassay.llm.top_k import SortedListIndex, find_nearest_neighbours


@pytest.mark.parametrize("kind", [np.float32, np.float64, np.int64])
@pytest.mark.parametrize("party", [1, 6])
@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 400), st.integers(1, 4), st.integers(1, 7))
def test_search_is_exact_with_many_ties(kind, party, seed, num_vectors, dim, k):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (num_vectors, dim))
    queries = rng.integers(-2, 3, (party, dim))
    result = SortedListIndex(vectors.astype(kind)).search(
        queries.astype(kind), k, np.arange(party)
    )
    for query_id, scores in enumerate(queries @ vectors.T):
        expected = sorted(
            set(range(num_vectors)) - {query_id}, key=lambda row: (-scores[row], row)
        )[:k]
        assert result.rows[result.queries == query_id].tolist() == expected
        assert (
            result.scores[result.queries == query_id].tolist()
            == scores[expected].tolist()
        )


def test_search_stops_early_once_top_k_exceeds_threshold():
    index = SortedListIndex(
        np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    )
    selective_query = [5, -3, 2]
    zero_query = [0, 0, 0]
    assert index.search(np.array([selective_query]), 5, np.array([-1])).scored < 2000
    assert (
        20_000
        < index.search(
            np.array([selective_query, zero_query]), 5, np.full(2, -1)
        ).scored
        < 23_000
    )


def test_handles_multiple_query_batches_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).integers(-4000, 4000, (300, 8))
    vectors[::3] = vectors[0]
    embeddings = table(spark, "embeddings", list(enumerate((vectors / 256).tolist())))
    expected = []
    for query_id, scores in enumerate((vectors @ vectors.T).tolist()):
        ranked = sorted(
            set(range(300)) - {query_id}, key=lambda row: (-scores[row], row)
        )
        expected += [
            (query_id, rank, row, scores[row]) for rank, row in enumerate(ranked[:5], 1)
        ]
    assert (
        sorted(map(tuple, find_nearest_neighbours(embeddings, embeddings, 5).collect()))
        == expected
    )


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_handles_edge_case_vectors_across_block_sizes(spark, block_rows):
    rng = random.Random(2)
    valid = [
        (n, [rng.choice([-1.0, -0.001, 0.0, 0.5]) for _ in range(3)]) for n in range(60)
    ]
    valid += [
        (-1, []),
        (61, [1.0]),
        (62, [2.0**20, 1.0, 0.0]),
        (63, [2.0**20, 0.5, 0.0]),
    ]
    invalid = [(70, None), (71, [None, 1.0]), (72, [math.nan]), (73, [-math.inf])]
    null_or_duplicate_ids = [(None, [9.0]), valid[0], (61, [0.5])]
    vectors = table(spark, "embeddings", valid + invalid + null_or_duplicate_ids)

    def quantized_dot(left, right):
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    expected = []
    for query_id, query in valid:
        ranked = sorted(
            (-quantized_dot(query, candidate), n)
            for n, candidate in valid
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:5], 1)
        ]
    actual = find_nearest_neighbours(
        vectors, vectors, 5, block_rows=block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)

    vectors = vectors.union(table(spark, "embeddings", [(74, [1e30])]))
    with pytest.raises(SparkRuntimeException, match="74.* exceeds 64 bits"):
        find_nearest_neighbours(vectors, vectors, 5, block_rows=block_rows).collect()


@pytest.mark.parametrize("block_rows", [2, 8192])
def test_includes_large_vectors_when_scores_fit_in_64_bits(spark, block_rows):
    input_rows = [(n, [n / 256] * 64) for n in range(4)] + [(4, [2.0**20] + [0.0] * 63)]
    input_rows += [
        (5, [0.0, 2.0**100, -(2.0**100), 1 / 256]),
        (6, [0.0] * 63 + [-(2.0**50)]),
    ]
    expected = []
    for query_id, query in input_rows:
        scores = [
            sum(int(256 * x) * int(256 * y) for x, y in zip(query, row))
            for _, row in input_rows
        ]
        ranked = sorted(set(range(7)) - {query_id}, key=lambda row: (-scores[row], row))
        expected += [
            (query_id, rank, row, scores[row]) for rank, row in enumerate(ranked[:5], 1)
        ]
    vectors = table(spark, "embeddings", input_rows)
    actual = find_nearest_neighbours(
        vectors, vectors, 5, block_rows=block_rows
    ).collect()
    assert sorted(map(tuple, actual)) == expected


def test_negative_score_overflow_raises_only_within_top_k(spark):
    vectors = table(spark, "embeddings", [(0, [1.0]), (1, [-1e30]), (2, [-(2.0**47)])])
    query = vectors.filter("vec_id = 0")
    assert find_nearest_neighbours(query, vectors, 1, block_rows=1).collect() == [
        (0, 1, 2, -(2**63))
    ]
    with pytest.raises(SparkRuntimeException, match="0 and 1 exceeds 64 bits"):
        find_nearest_neighbours(query, vectors, 2).collect()


def test_handles_fewer_than_k_candidates_and_blocks_without_candidates(spark):
    vectors = table(spark, "embeddings", [(n, [1.0]) for n in range(3)])
    actual = find_nearest_neighbours(
        vectors.filter("vec_id = 1"), vectors, 5, block_rows=1
    ).collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 0, 65536), (1, 2, 2, 65536)]
