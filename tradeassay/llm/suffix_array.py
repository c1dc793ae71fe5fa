"""Suffix arrays over concatenated token streams, used to detect repeated passages."""

import numpy as np
import pyarrow as pa

from tradeassay.llm.batches import lengths_to_offsets


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and suffix ranks by prefix doubling (Manber and Myers, 1993).

    Only the first ``depth`` tokens are compared. Suffixes have equal rank if and only if they share
    a prefix of at least that length, and such suffixes are adjacent in the array.
    """
    ranks = pa.array(tokens).dictionary_encode().indices.to_numpy().astype(np.int64)
    suffixes = np.argsort(ranks) if depth == 1 else None
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        sort_keys = ranks * (len(ranks) + 1)
        sort_keys[:-step] += ranks[step:] + 1
        suffixes = np.argsort(sort_keys)
        ranks[suffixes] = lengths_to_offsets(np.diff(sort_keys[suffixes]) > 0)
        prefix_length += step
    return suffixes, ranks


def ngram_document_frequencies(
    tokens: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the document frequency of the n-gram starting at each token position.

    The frequency is 0 where the n-gram would extend past the end of its document. Longer repeated
    passages appear as consecutive repeated n-grams.
    """
    suffixes, ranks = sort_suffixes(tokens, ngram_size)
    doc_indices = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    suffixes = suffixes[
        (np.arange(len(tokens)) + ngram_size <= offsets[doc_indices + 1])[suffixes]
    ]
    doc_frequencies = np.zeros(len(tokens), np.int64)
    doc_frequencies[suffixes] = 1

    adjacent_matches = np.flatnonzero(np.diff(ranks[suffixes]) == 0)
    repeat_positions = suffixes[np.union1d(adjacent_matches, adjacent_matches + 1)]
    rank_doc_keys = np.unique(
        ranks[repeat_positions] * len(offsets) + doc_indices[repeat_positions]
    )
    doc_frequencies[repeat_positions] = np.bincount(rank_doc_keys // len(offsets))[
        ranks[repeat_positions]
    ]
    return doc_frequencies
