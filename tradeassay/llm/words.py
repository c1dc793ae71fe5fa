"""Vectorized tokenization and 64-bit hashing of text batches, without a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradeassay.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    from_string_array,
    ranges,
)

_SPACE = ord(" ")
# The increment and the two multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def _build_translation_table(separator_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps separator bytes to spaces."""
    return re.sub(separator_pattern, b" ", bytes(range(256)).lower())


BY_WHITE_SPACE = _build_translation_table(rb"[\x20\x09-\x0D]")
BY_PUNCTUATION = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class TokenizedBatch:
    """All words of a batch in order. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def run_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of each n-gram that lies within a single text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - ngram_size + 1, 0))

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        lengths = self.lengths[word_indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[word_indices], lengths)
        ]
        return to_binary_array(lengths_to_offsets(lengths), word_bytes).cast(
            pa.string()
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedBatch:
    """Tokenize texts using ``BY_WHITE_SPACE`` or ``BY_PUNCTUATION``, lowercasing A-Z."""
    text_offsets, text_bytes = from_string_array(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    data = text_bytes.translate(translation_table) + b" "
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    hashes = hash_spans(data, starts, lengths)
    return TokenizedBatch(
        data, starts, lengths, np.searchsorted(starts, text_offsets), hashes
    )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span, reading it in eight-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix_hashes(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * ranges(np.ones_like(long_spans), n_extra_chunks)
    chunks = (
        uint64_view[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    chunk_hashes = mix_hashes(chunks + offsets.astype(np.uint64) * _STEP)
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
    )
    return hashes + lengths.astype(np.uint64) * _STEP


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive words."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _STEP
        combined += hashes[offset : offset + n_ngrams]
    return mix_hashes(combined)
