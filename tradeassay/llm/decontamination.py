"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same k-gram, so joining on fingerprints finds every shared
window, even though adjacent windows usually have the same fingerprint. Each match is then expanded
to its full window and verified word by word, so hash collisions cannot affect the result.

The corpus is scanned once and full texts are never shuffled: each document emits only the
fingerprints that pass a Bloom filter built from the benchmark, along with a few words of context.
Fingerprints and windows are deduplicated across benchmark items, which keeps join fan-out low even
for a prompt shared by all items and many documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zip_with,
)

from tradeassay.llm import bloom
from tradeassay.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_arrow_udf,
    ranges,
    sanitised_text,
)
from tradeassay.llm.rows import ROW_KEY, select_with_row_key, pack_documents
from tradeassay.llm.words import (
    BY_PUNCTUATION,
    TokenizedBatch,
    hash_ngrams,
    split_words,
)
from tradeassay.scaling.skew import attach, join_sparse_lookup
from tradeassay.scaling.staging import Staged, materialize, written

# Each entry in ``marks`` is a fingerprint for windows of ``length`` words. ``anchor`` is the word
# offset of its k-gram in the text, and ``words`` is the context starting at word offset ``first``.
_FINGERPRINT_SCHEMA = (
    "n_words long, marks array<struct<"
    "fingerprint: long, length: int, anchor: int, first: int, words: array<string>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Settings for benchmark overlap detection.

    A match requires ``window_words`` consecutive words of an item, or all words of a shorter item.
    A document is contaminated if matches cover at least ``min_percent`` of its words. ``gram_words``
    only affects performance: shorter k-grams give fewer fingerprints but more spurious candidates.
    """

    window_words: int = 13
    gram_words: int = 8
    min_percent: int = 5


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Compute the overlap of each ``docs_df`` row (doc_id, text) with ``benchmark_df`` (item_id, text).

    Words are split on ASCII punctuation and whitespace, and A-Z is lowercased. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (number of matched words), ``item_ids`` (as sorted strings), ``spans``
    (maximal ranges of matched words, zero-based and end-exclusive) and ``contaminated``.

    Null and empty texts have no words and are never contaminated. An empty benchmark flags nothing.
    Each row is evaluated on its own text, even if its id is null or duplicated. Items with a null
    id count towards matches but are omitted from ``item_ids``, and duplicate items are listed once.
    Other columns are ignored.
    """
    windows = _distinct_windows(benchmark_df, settings)
    fingerprints_df = _fingerprint_documents(docs_df, windows, settings)
    matches_df = _find_window_matches(fingerprints_df, windows)
    coverage_df = _compute_coverage(matches_df, settings).join(
        _collect_matched_item_ids(matches_df, windows), ROW_KEY
    )
    return attach(fingerprints_df.drop("marks"), coverage_df, ROW_KEY).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("spans", array()).alias("spans"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    windows = _distinct_windows(benchmark_df, settings)
    coverage_df = _compute_coverage(
        _find_window_matches(
            _fingerprint_documents(docs_df, windows, settings), windows
        ),
        settings,
    )
    contaminated_df = coverage_df.filter("contaminated").select(
        *ROW_KEY, "contaminated"
    )
    flagged_df = join_sparse_lookup(pack_documents(docs_df), contaminated_df, ROW_KEY)
    return flagged_df.filter("contaminated IS NULL").select("_doc.*")


def _distinct_windows(benchmark_df: DataFrame, settings: WinnowingConfig) -> Staged:
    """Return each distinct benchmark ``window`` with its fingerprint and k-gram offset (``lead``).

    ``holders`` is a hash of ``item_ids``, used as a compact key because the windows of a passage
    usually share the same list.
    """
    fingerprints_df = apply_arrow_udf(
        partial(_compute_item_fingerprints, settings),
        _FINGERPRINT_SCHEMA,
        sanitised_text(),
    ).added_to(benchmark_df)
    kgram_offset = (col("anchor") - col("first")).alias("lead")
    return materialize(
        fingerprints_df.select(col("item_id").cast("string"), inline("marks"))
        .groupBy(
            array_join("words", " ").alias("window"),
            "fingerprint",
            "length",
            kgram_offset,
        )
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn("holders", unhex(sha2(to_json("item_ids"), 256))),
        lengths=collect_set("length"),
    )


def _fingerprint_documents(
    docs_df: DataFrame, windows: Staged, settings: WinnowingConfig
) -> DataFrame:
    """Return each document's word count and the fingerprints (``marks``) that may match the benchmark."""
    bitset = bloom.build_filter(windows.frame, "fingerprint", windows.rows)
    bloom_filter = docs_df.sparkSession.sparkContext.broadcast(bitset)
    lengths = sorted(windows.figures["lengths"]) or [settings.window_words]
    fingerprints = apply_arrow_udf(
        partial(_compute_document_fingerprints, settings, lengths, bloom_filter),
        _FINGERPRINT_SCHEMA,
        sanitised_text(),
    )
    return written(
        fingerprints.added_to(select_with_row_key(docs_df, "doc_id", "text")).drop(
            "text"
        )
    )


def _find_window_matches(fingerprints_df: DataFrame, windows: Staged) -> DataFrame:
    """Join on fingerprints, expand each candidate to its window, and keep exact benchmark matches."""
    kgram_offsets = windows.narrowed(
        lambda df: df.select("fingerprint", "length", "lead").distinct()
    )
    probes_df = fingerprints_df.select(*ROW_KEY, "n_words", inline("marks"))
    start = col("anchor") - col("lead")
    context_offset = start - col("first")
    words = when(
        context_offset >= 0, F.slice("words", context_offset + 1, col("length"))
    )
    window = array_join(words, " ").alias("window")
    candidates_df = attach(
        probes_df, kgram_offsets, ["fingerprint", "length"], "inner"
    ).select(*ROW_KEY, "n_words", "length", start.alias("start"), window)
    benchmark_windows = windows.narrowed(
        lambda df: df.select("window", "length", "holders")
    )
    return attach(candidates_df, benchmark_windows, ["window", "length"], "inner")


def _compute_coverage(matches_df: DataFrame, settings: WinnowingConfig) -> DataFrame:
    """Compute the matched word count, spans and contamination flag for each document with a match."""
    start = col("start")
    matched_positions = flatten(collect_set(sequence(start, start + col("length") - 1)))
    n_hit = size("hit").cast("long")
    return (
        matches_df.groupBy(*ROW_KEY, "n_words")
        .agg(sort_array(array_distinct(matched_positions)).alias("hit"))
        .select(
            *ROW_KEY,
            n_hit.alias("n_hit"),
            _positions_to_spans(col("hit")).alias("spans"),
            (100 * n_hit >= settings.min_percent * col("n_words")).alias(
                "contaminated"
            ),
        )
    )


def _collect_matched_item_ids(matches_df: DataFrame, windows: Staged) -> DataFrame:
    """Collect each matched document's ``item_ids``, with one lookup per passage, not per window."""
    item_id_lookup = windows.narrowed(
        lambda df: df.select("holders", "item_ids").distinct()
    )
    item_ids = sort_array(array_distinct(flatten(collect_list("item_ids"))))
    return (
        attach(
            matches_df.select(*ROW_KEY, "holders").distinct(),
            item_id_lookup,
            ["holders"],
            "inner",
        )
        .groupBy(*ROW_KEY)
        .agg(item_ids.alias("item_ids"))
    )


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into maximal contiguous ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )


def _compute_item_fingerprints(settings: WinnowingConfig, texts: pa.Array) -> tuple:
    """Build one fingerprint record per window of each benchmark item, with the window's words."""
    words = split_words(texts, BY_PUNCTUATION)
    window_lengths = np.minimum(words.counts, settings.window_words)
    record_chunks = []
    for length in np.unique(np.maximum(window_lengths, 1)).tolist():
        kgram_hashes = hash_ngrams(words.hashes, min(settings.gram_words, length))
        starts = words.run_starts(length)
        starts = starts[window_lengths[words.owners(starts)] == length]
        anchors = _min_kgram_positions(
            kgram_hashes, starts, _last_kgram_offset(settings, length)
        )
        record_chunks.append(
            _build_fingerprint_records(
                words, length, kgram_hashes, anchors, starts, starts + length
            )
        )
    return _group_fingerprints_by_text(words, record_chunks)


def _compute_document_fingerprints(
    settings: WinnowingConfig,
    lengths: Sequence[int],
    admitted: Broadcast,
    texts: pa.Array,
) -> tuple:
    """Build one record per fingerprint that passes the broadcast Bloom filter ``admitted``.

    Each record includes enough context to cover any window containing its k-gram.
    """
    words = split_words(texts, BY_PUNCTUATION)
    record_chunks = []
    for length in lengths:
        max_offset = _last_kgram_offset(settings, length)
        kgram_hashes = hash_ngrams(words.hashes, length - max_offset)
        min_hashes = kgram_hashes.copy()
        for offset in range(1, max_offset + 1):
            np.minimum(
                min_hashes[:-offset], kgram_hashes[offset:], out=min_hashes[:-offset]
            )
        starts = words.run_starts(length)
        starts = starts[bloom.probe_filter(admitted.value, min_hashes[starts])]
        anchors = np.unique(_min_kgram_positions(kgram_hashes, starts, max_offset))
        text_indices = words.owners(anchors)
        context_starts = np.maximum(anchors - max_offset, words.bounds[text_indices])
        context_ends = np.minimum(anchors + length, words.bounds[text_indices + 1])
        record_chunks.append(
            _build_fingerprint_records(
                words, length, kgram_hashes, anchors, context_starts, context_ends
            )
        )
    return _group_fingerprints_by_text(words, record_chunks)


def _last_kgram_offset(settings: WinnowingConfig, length: int) -> int:
    """Return the offset of the last k-gram in a window of ``length`` words."""
    return max(length - settings.gram_words, 0)


def _min_kgram_positions(
    kgram_hashes: np.ndarray, starts: np.ndarray, max_offset: int
) -> np.ndarray:
    """Return the position of the minimum k-gram hash in each window (leftmost on ties)."""
    return starts + kgram_hashes[starts[:, None] + np.arange(max_offset + 1)].argmin(
        axis=1
    )


def _build_fingerprint_records(
    words: TokenizedBatch,
    length: int,
    kgram_hashes: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    text_indices = words.owners(anchors)
    fields = {
        "fingerprint": kgram_hashes[anchors].view(np.int64),
        "length": np.full(len(anchors), length),
        "anchor": anchors - words.bounds[text_indices],
        "first": starts - words.bounds[text_indices],
        "words": to_list_array(
            lengths_to_offsets(ends - starts),
            words.spelled(ranges(starts, ends - starts)),
        ),
    }
    return text_indices, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _group_fingerprints_by_text(
    words: TokenizedBatch, record_chunks: Sequence[tuple[np.ndarray, pa.StructArray]]
) -> tuple:
    text_indices = np.concatenate([text_indices for text_indices, _ in record_chunks])
    records = pa.concat_arrays([records for _, records in record_chunks]).take(
        np.argsort(text_indices)
    )
    counts = np.bincount(text_indices, minlength=len(words.counts))
    return words.counts, to_list_array(lengths_to_offsets(counts), records)
