"""Word shingle sets as sorted 64-bit hashes, with MinHash signatures and exact intersection sizes."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tradeassay.llm.batches import lengths_to_offsets, ranges
from tradeassay.llm.words import (
    BY_WHITE_SPACE,
    TokenizedBatch,
    mix_hashes,
    hash_ngrams,
    split_words,
)

# A batch of shingle sets, stored as (offsets, concatenated hashes).
ShingleSets = tuple[np.ndarray, np.ndarray]

_PRODUCT_COLUMNS = 2048


def shingle_sets(texts: pa.Array, ngram_size: int) -> ShingleSets:
    """Return each text's distinct shingles, using whitespace tokenisation and ASCII lowercasing."""
    return distinct_ngrams(split_words(texts, BY_WHITE_SPACE), ngram_size)


def distinct_ngrams(words: TokenizedBatch, ngram_size: int) -> ShingleSets:
    """Return each text's distinct word n-grams. A text with 1 to n-1 words yields a single n-gram."""
    effective_sizes = np.minimum(words.counts, ngram_size)
    counts = np.where(effective_sizes > 0, words.counts - effective_sizes + 1, 0)
    offsets = lengths_to_offsets(counts)
    ngrams = np.empty(offsets[-1], np.uint64)
    for size in np.unique(effective_sizes[effective_sizes > 0]).tolist():
        text_indices = np.flatnonzero(effective_sizes == size)
        word_hashes = words.hashes[
            ranges(words.bounds[text_indices], words.counts[text_indices])
        ]
        starts = ranges(
            lengths_to_offsets(words.counts[text_indices])[:-1], counts[text_indices]
        )
        ngrams[ranges(offsets[text_indices], counts[text_indices])] = hash_ngrams(
            word_hashes, size
        )[starts]
    for start, end in pairwise(offsets.tolist()):
        ngrams[start:end].sort()
    is_first_occurrence = np.ones(len(ngrams), bool)
    is_first_occurrence[1:] = ngrams[1:] != ngrams[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return lengths_to_offsets(is_first_occurrence)[offsets], ngrams[is_first_occurrence]


def unpack_sets(sets: ShingleSets) -> list[np.ndarray]:
    """Split a batch into one array of hashes per set."""
    offsets, hashes = sets
    return [hashes[start:end] for start, end in pairwise(offsets.tolist())]


def minhash_signatures(sets: ShingleSets, num_permutations: int) -> np.ndarray:
    """Compute each set's MinHash signature, with one value per permutation; zeros if it is empty."""
    offsets, hashes = sets
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    high_bits = (hashes >> 32).astype(np.uint32)
    multipliers = (
        mix_hashes(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(offsets) - 1, num_permutations), np.uint32)
    permuted = np.empty_like(high_bits)
    for i, multiplier in enumerate(multipliers):
        np.multiply(high_bits, multiplier, out=permuted)
        signatures[non_empty, i] = np.minimum.reduceat(permuted, starts)
    return signatures


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute the intersection size of every left-right pair of sets by matrix multiplication."""
    common_hashes = np.intersect1d(left[1], right[1])
    sides = [_sorted_entries(sets) for sets in (left, right)]
    sizes = np.zeros((len(left[0]) - 1, len(right[0]) - 1), np.int64)
    for start in range(0, len(common_hashes), _PRODUCT_COLUMNS):
        chunk = common_hashes[start : start + _PRODUCT_COLUMNS]
        left_matrix, right_matrix = (
            _incidence_matrix(*side, num_sets, chunk)
            for side, num_sets in zip(sides, sizes.shape)
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes


def _sorted_entries(sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
    offsets, hashes = sets
    order = np.argsort(hashes)
    return (
        hashes[order],
        np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[order],
    )


def _incidence_matrix(
    hashes: np.ndarray,
    set_indices: np.ndarray,
    num_sets: int,
    column_hashes: np.ndarray,
) -> np.ndarray:
    starts = np.searchsorted(hashes, column_hashes)
    counts = np.searchsorted(hashes, column_hashes, side="right") - starts
    matrix = np.zeros((num_sets, len(column_hashes)), np.float32)
    matrix[
        set_indices[ranges(starts, counts)],
        np.repeat(np.arange(len(column_hashes)), counts),
    ] = 1
    return matrix
