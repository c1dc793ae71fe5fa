"""Near-duplicate document detection with MinHash and an LSH forest.

1. Compute all signatures in one pass. Documents with identical shingle sets collapse into a single
   node, so exact duplicates add no comparisons.
2. Generate candidate pairs from each node's longest-common-prefix neighbours (``lsh_forest``).
3. Fetch only the candidates' texts and verify each pair against the full shingle sets.
4. Find the edges that the neighbour search missed in dense buckets (``crowds``).
5. Group documents by connected component (``components``).

Each step writes its result to shared storage, so losing an executor reruns only its own tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tradeassay.llm.batches import to_list_array, apply_arrow_udf, sanitised_text
from tradeassay.llm.components import connected_components
from tradeassay.llm.crowds import (
    meets_jaccard_threshold,
    filter_merge_candidates,
    find_missing_edges,
)
from tradeassay.llm.lsh_forest import (
    LSHForestConfig,
    candidate_pairs,
    find_neighbourhoods,
)
from tradeassay.llm.rows import ROW_KEY, select_with_row_key, pack_documents
from tradeassay.llm.shingles import unpack_sets, minhash_signatures, shingle_sets
from tradeassay.scaling.skew import attach, join_sparse_lookup
from tradeassay.scaling.staging import materialize, written


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. ``min_percent`` is the Jaccard threshold for word shingle sets.

    For a much lower ``min_percent``, give the forest more trees or a smaller ``min_depth``.
    """

    shingle_words: int = 5
    min_percent: int = 75
    forest: LSHForestConfig = LSHForestConfig()


def near_duplicate_groups(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs`` (doc_id, text).

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared as 64-bit
    hashes. A text shorter than a shingle yields one shingle. Null, empty or blank texts have no
    shingles and never match. ``component_id`` is the smallest id in the connected component, and
    ``kept`` is true if it equals the row's id.

    Each row is matched on its own text, even if its id is duplicated. A row with a null id is kept
    only if all ids in its group are null. Empty input yields empty output, and other columns are
    ignored.
    """
    return _assign_duplicate_groups(docs, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, plus all rows without words.

    Columns are unchanged. Ties on the id are broken by row hash, leaving exactly one row per group.
    """
    duplicates = materialize(
        _assign_duplicate_groups(docs, settings)
        .filter(~col("kept") | (col("claims") > 1))
        .dropDuplicates(ROW_KEY)
        .select(*ROW_KEY, "component", "kept"),
        tied=count_if("kept"),
    )
    flagged_docs = join_sparse_lookup(pack_documents(docs), duplicates, ROW_KEY)
    deduplicated = flagged_docs.filter("kept IS NULL").select("_doc")
    if duplicates.figures["tied"]:
        representative = min_by("_doc", xxhash64(col("_doc").cast("string"))).alias(
            "_doc"
        )
        deduplicated = deduplicated.union(
            flagged_docs.filter("kept")
            .groupBy("component")
            .agg(representative)
            .select("_doc")
        )
    return deduplicated.select("_doc.*")


def _assign_duplicate_groups(docs: DataFrame, settings: SimilarityConfig) -> DataFrame:
    """Assign each row to a group; ``claims`` counts the rows tied for the group's smallest id."""
    schema = "n_shingles long, set_key binary, signature binary"
    signatures = apply_arrow_udf(
        partial(_compute_signatures, settings), schema, sanitised_text()
    )
    doc_signatures = written(
        signatures.added_to(select_with_row_key(docs, "doc_id", "text")).drop("text")
    )
    non_empty_docs = doc_signatures.filter("n_shingles > 0")
    nodes = written(
        non_empty_docs.groupBy("set_key")
        .agg(F.min(struct(*ROW_KEY, "signature")).alias("example"))
        .select("set_key", "example.*", monotonically_increasing_id().alias("node"))
    )
    node_components = _with_component(
        nodes.select("set_key", "node"), _find_components(docs, nodes, settings)
    )
    members = written(
        non_empty_docs.drop("signature")
        .join(node_components, "set_key")
        .drop("set_key", "node")
    )
    representatives = written(
        members.groupBy("component", "doc_id")
        .count()
        .groupBy("component")
        .agg(
            F.min("doc_id").alias("component_id"),
            coalesce(min_by("count", "doc_id"), F.max("count")).alias("claims"),
        )
    )
    empty_docs = doc_signatures.filter("n_shingles = 0").select(
        *ROW_KEY, "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    assignments = members.join(representatives, "component").unionByName(
        empty_docs, allowMissingColumns=True
    )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def _find_components(
    docs: DataFrame, nodes: DataFrame, settings: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge."""
    neighbourhoods = written(find_neighbourhoods(nodes, settings.forest))
    candidate_keys = nodes.join(neighbourhoods, "node", "left_semi").select(
        *ROW_KEY, "node"
    )
    candidate_docs = attach(
        select_with_row_key(docs, "text"), candidate_keys, ROW_KEY, "inner"
    )
    texts = written(
        candidate_docs.select("node", sanitised_text().alias("text")).dropDuplicates(
            ["node"]
        )
    )

    pairs = candidate_pairs(neighbourhoods).join(texts, "node")
    pairs = pairs.join(texts.toDF("other", "other_text"), "other")
    text_columns = col("text"), col("other_text")
    checked_pairs = apply_arrow_udf(
        partial(_verify_candidate_pairs, settings), "is_link boolean", *text_columns
    ).added_to(pairs)
    components = connected_components(
        checked_pairs.filter("is_link").select("node", "other")
    )

    dense_nodes = (
        neighbourhoods.filter("size(crowds) > 0")
        .select("node", "crowds")
        .join(texts, "node")
    )
    shingles = apply_arrow_udf(
        partial(_compute_shingles, settings), "shingles array<long>", col("text")
    )
    dense_nodes = written(
        shingles.added_to(_with_component(dense_nodes, components)).drop("text")
    )
    merge_candidates = materialize(
        filter_merge_candidates(dense_nodes, settings.min_percent),
        sized=False,
        keep=written,
    )
    if not merge_candidates.rows:
        return components
    missing_edges = find_missing_edges(merge_candidates.frame, settings.min_percent)
    return connected_components(
        components.union(missing_edges).filter("node != component")
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, defaulting to the node's own id for isolated nodes."""
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _compute_signatures(settings: SimilarityConfig, texts: pa.Array) -> tuple:
    packed_sets = shingle_sets(texts, settings.shingle_words)
    set_keys = [
        xxhash.xxh3_128_digest(shingles) for shingles in unpack_sets(packed_sets)
    ]
    signatures = [
        row.tobytes() for row in minhash_signatures(packed_sets, settings.forest.hashes)
    ]
    return np.diff(packed_sets[0]), set_keys, signatures


def _verify_candidate_pairs(
    settings: SimilarityConfig, texts: pa.Array, others: pa.Array
) -> list[np.ndarray]:
    left, right = (
        shingle_sets(side, settings.shingle_words) for side in (texts, others)
    )
    pairs = zip(unpack_sets(left), unpack_sets(right), strict=True)
    intersection_sizes = np.array(
        [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
    )
    return [
        meets_jaccard_threshold(
            intersection_sizes,
            np.diff(left[0]),
            np.diff(right[0]),
            settings.min_percent,
        )
    ]


def _compute_shingles(settings: SimilarityConfig, texts: pa.Array) -> list[pa.Array]:
    offsets, shingles = shingle_sets(texts, settings.shingle_words)
    return [to_list_array(offsets, shingles.view(np.int64))]
