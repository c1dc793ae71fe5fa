"""Test that near-duplicate groups match the connected components of an all-pairs comparison."""

import itertools
import random

from tests.llm.corpus import sort_rows, generate_text, table, words
from tests.llm.test_words import reference_shingles
from tests.support import by, rows
from tests.test_recovery import inject_task_failures
from tradeassay.llm import crowds, lsh_forest
from tradeassay.llm.components import connected_components
from tradeassay.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tradeassay.session import ROWS_PER_TASK_KEY, session_settings


def brute_force_groups(docs):
    shingle_sets = [reference_shingles(text) for _, text in docs]
    groups = [{index} for index in range(len(docs))]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and groups[i] is not groups[j] and 100 * len(a & b) >= 75 * len(a | b):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups):
        min_doc_id = min({docs[index][0] for index in group} - {None}, default=None)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def assert_matches_brute_force(df, docs):
    actual = map(tuple, near_duplicate_groups(df).collect())
    assert sort_rows(actual) == sort_rows(brute_force_groups(docs))


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two\tWords"),
    (5, "two words "),
    (6, "two words."),
    (7, "Ü"),
    (8, "ü"),
    (10, generate_text("bound", 104)),
    (9, generate_text("bound", 79)),
    (11, generate_text("below", 105)),
    (12, generate_text("below", 79)),
    (13, generate_text("long", 150_000)),
    (14, generate_text("long", 149_000)),
    (15, "a row that is there twice"),
    (15, "a row that is there twice"),
    (5, "another text under a used id"),
    (None, "two words"),
    (None, "no id at all"),
    (None, "No id at all"),
]


def test_matches_brute_force_on_edge_cases_and_at_jaccard_threshold(spark):
    assert_matches_brute_force(
        table(spark, "documents", EDGE_CASE_DOCS), EDGE_CASE_DOCS
    )


def test_keeps_one_row_per_duplicate_group(spark):
    docs = table(spark, "documents", EDGE_CASE_DOCS)
    deduplicated = rows(drop_near_duplicates(docs))
    expected_doc_ids = [1, 2, 3, 4, 5, 6, 7, 8, 9, 11, 12, 13, 15, None]
    assert sort_rows(row["doc_id"] for row in deduplicated) == sort_rows(
        expected_doc_ids
    )
    input_rows = rows(docs)
    assert all(row in input_rows for row in deduplicated)


def test_dense_clusters_near_threshold_with_task_failures_and_broadcast_disabled(
    spark, as_if_huge
):
    rng, texts = random.Random(5), []
    for _ in range(500):
        variant = words("crowd", 100)
        for index in rng.sample(range(2, 100, 6), 5):
            variant[index] = rng.choice(["one", "other"])
        texts.append(" ".join(variant))
    chain_words = words("chain", 600)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 500, 12)]
    texts += [
        f"{generate_text('passage', 70)} {generate_text(n, 30)}" for n in range(60)
    ] + [texts[0]] * 300
    docs = list(zip(rng.sample(range(10_000), len(texts)), texts))
    with session_settings(spark, {ROWS_PER_TASK_KEY: 2000}):
        assert_matches_brute_force(
            inject_task_failures(table(spark, "documents", docs, clashing=False)), docs
        )


def test_connected_components_via_graph_contraction(spark, as_if_huge):
    path_edges = [(n, n + 1) for n in range(60)]
    star_edges = [(1000, n) for n in range(1001, 1100)]
    edges = spark.createDataFrame(
        [*path_edges, *star_edges, (-5, -5), (-7, -8), (-8, -7)], "a long, b long"
    )
    groups = {}
    for node, component in by(connected_components(edges), "node", "component").items():
        groups.setdefault(component, set()).add(node)
    assert all(component in nodes for component, nodes in groups.items())
    expected = [{-7, -8}, {-5}, set(range(61)), set(range(1000, 1100))]
    assert sorted(groups.values(), key=min) == expected


def test_lsh_forest_searches_dense_buckets_deeper_than_sparse_buckets(spark):
    sparse = ["ax", "ay", "az"]
    dense = ["bx", "bx", "by", "by", "bz", "bz"]
    singleton = ["cx"]
    signatures = [
        "".join(4 * char for char in label).encode()
        for label in sparse + dense + singleton
    ]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "node long, signature binary"
    )
    config = lsh_forest.LSHForestConfig(trees=1, min_depth=1, max_depth=2, leaf_size=3)
    neighbourhoods = by(lsh_forest.find_neighbourhoods(signatures_df, config), "node")
    assert (neighbourhoods[0]["partners"], neighbourhoods[0]["crowds"]) == ([1, 2], [])
    assert (neighbourhoods[3]["partners"], neighbourhoods[3]["company"]) == ([4], 6)
    assert 9 not in neighbourhoods


def test_merge_candidates_exclude_connected_duplicates_and_partial_overlaps(spark):
    shared_shingles = list(range(80))
    duplicate_shingles = list(range(100, 200))
    candidate_shingles = list(range(200, 300))
    input_rows = [
        (n, n, shared_shingles + list(range(1000 * n, 1000 * n + 20)))
        for n in range(1, 20)
    ]
    input_rows += [(n, 20, [*duplicate_shingles, -n]) for n in range(20, 40)]
    input_rows += [(40, 40, candidate_shingles), (41, 41, candidate_shingles[:75])]
    shingles_df = spark.createDataFrame(
        input_rows, "node long, component long, shingles array<long>"
    )
    assert sorted(by(crowds.filter_merge_candidates(shingles_df, 75), "node")) == [
        40,
        41,
    ]
