"""Byte-level BPE encoding and decoding for a given vocabulary, using a two-tier lookup.

Texts are split into pre-tokens, which are deduplicated within each batch. Pre-tokens that are
already vocabulary tokens are looked up with a minimal perfect hash. The rest are merged pairwise,
lowest rank first, using a heap over a linked list of their bytes, which takes ``O(n log n)`` time
for any length. Rows are processed independently, so no shuffle is needed.
"""

import base64
import heapq
import struct
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tradeassay.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    apply_arrow_udf,
    from_string_array,
    sanitised_text,
)
from tradeassay.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern used to train the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Token ids are stored in the format that training data loaders memory-map.
TOKEN_ID = np.dtype("<u4")
# Each task caches its merged pre-tokens and clears the cache when it exceeds this size.
_MAX_CACHE_BYTES = 2**24


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each single byte."
            )
        self._ranks, self._pattern = dict(ranks), pattern
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        keys = pa.array(list(ranks), pa.binary())
        self._hash = PerfectHash(keys)
        self._slot_ids = np.empty(len(keys), TOKEN_ID)
        self._slot_ids[self._hash.slots(keys)] = list(ranks.values())
        self._remembered = self._merged(keys[:0])

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        split_texts = [
            regex.findall(self._pattern, text, concurrent=False)
            for text in texts.to_pylist()
        ]
        pre_tokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        offsets, ids = from_string_array(
            self._resolve(pre_tokens.dictionary).take(pre_tokens.indices)
        )
        return to_binary_array(
            offsets[lengths_to_offsets(list(map(len, split_texts)))], ids
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes."""
        id_offsets, data = from_string_array(packed_ids)
        if np.any(id_offsets % TOKEN_ID.itemsize):
            raise ValueError("Packed token ids take four bytes each.")
        ids = np.frombuffer(data, TOKEN_ID)
        if (
            np.any(ids >= len(self._tokens))
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise ValueError("A token id is not in the vocabulary.")
        offsets, text = from_string_array(tokens)
        return to_binary_array(offsets[id_offsets // TOKEN_ID.itemsize], text)

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        """Look up the packed ids of each pre-token, falling back to BPE merging on a miss."""
        ids = self._slot_ids[self._hash.slots(pre_tokens)]
        packed_ids = to_binary_array(TOKEN_ID.itemsize * np.arange(len(ids) + 1), ids)
        is_miss = pc.not_equal(self._tokens.take(ids), pre_tokens)
        return pc.replace_with_mask(
            packed_ids, is_miss, self._recall(pre_tokens.filter(is_miss))
        )

    def _recall(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the packed ids of pre-tokens that need merging, computing only cache misses."""
        cache = self._remembered
        if cache.nbytes > _MAX_CACHE_BYTES:
            cache = cache[:0]
        ids = cache["ids"].take(pc.index_in(pre_tokens, cache["piece"]))
        new_entries = self._merged(pre_tokens.filter(ids.is_null()))
        self._remembered = pa.concat_batches([cache, new_entries])
        return pc.replace_with_mask(ids, ids.is_null(), new_entries["ids"])

    def _merged(self, pre_tokens: pa.Array) -> pa.RecordBatch:
        ids = [
            byte_pair_encode(self._ranks, pre_token)
            for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
        ]
        return pa.record_batch(
            {"piece": pre_tokens, "ids": pa.array(ids, pa.large_binary())}
        )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, *, decoded: bool = False
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids`` (packed ``TOKEN_ID`` values).

    Special tokens are treated as ordinary text. If ``decoded`` is true, the ids are also decoded in
    the same pass into a binary ``decoded`` column. Null or empty text produces no tokens. All rows
    are preserved, including duplicates, and existing columns with the output names are replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        packed_ids = vocabulary.encode(texts)
        results = [
            pc.divide(pc.binary_length(packed_ids), TOKEN_ID.itemsize),
            packed_ids,
        ]
        return [*results, vocabulary.decode(packed_ids)] if decoded else results

    return_schema = "n_tokens long, token_ids binary" + (
        ", decoded binary" if decoded else ""
    )
    return apply_arrow_udf(encode_batch, return_schema, sanitised_text()).added_to(
        docs_df
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, adding or replacing ``decoded``. Null input produces empty bytes.

    The output is binary because a partial sequence may end in the middle of a character. An
    out-of-vocabulary id fails the job.
    """
    ids = coalesce("token_ids", lit(b""))
    fields = apply_arrow_udf(
        lambda packed_ids: [vocabulary.decode(packed_ids)], "decoded binary", ids
    )
    return fields.added_to(encoded_df)


def byte_pair_encode(ranks: Mapping[bytes, int], pre_token: bytes) -> bytes:
    """Encode a pre-token as packed ids, merging the lowest-rank pair first (leftmost on ties).

    Segments form a doubly linked list indexed by start offset. Heap entries invalidated by an
    earlier merge are deleted lazily: they stay on the heap and are skipped when popped.
    """
    size, get_rank = len(pre_token), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pre_token[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if next_start[start] != middle or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        left_start = prev_start[start]
        right_end = next_start[end]
        if (
            left_start >= 0
            and (rank := get_rank(pre_token[left_start:end])) is not None
        ):
            heapq.heappush(heap, (rank, left_start, start, end))
        if (
            right_end <= size
            and (rank := get_rank(pre_token[start:right_end])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, right_end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return struct.pack(f"<{len(ids)}I", *ids)
