"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import base64
import os
import sys
import unicodedata
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, table
from tests.support import rows
from tradeassay.llm import bpe
from tradeassay.llm.perfect_hash import PerfectHash
from tradeassay.llm.queries import RANK_FILE

EDGE_CASE_FRAGMENTS = [*" \n\t'sdé1½.\x1c\x85 ́𝄞", "  ", "ll", "the", "<|endoftext|>"]


@cache
def tokenizers(name=RANK_FILE):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return bpe.Vocabulary.load(path), tiktoken.Encoding(name, **options)


def expected_ids(text, name=RANK_FILE):
    return np.array(tokenizers(name)[1].encode_ordinary(text or ""), "<u4").tobytes()


def assert_round_trip(texts, name=RANK_FILE):
    vocabulary, _ = tokenizers(name)
    packed_ids = vocabulary.encode(pa.array(texts, pa.string()))
    pairs = zip(texts, packed_ids.to_pylist(), strict=True)
    assert [text for text, ids in pairs if ids != expected_ids(text, name)] == []
    assert vocabulary.decode(packed_ids).to_pylist() == [
        text.encode() for text in texts
    ]


@settings(deadline=None)
@given(st.sets(st.binary(max_size=20), min_size=1, max_size=200))
def test_perfect_hash_is_minimal_and_collision_free(keys):
    keys = pa.array(list(keys), pa.binary())
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


@pytest.mark.parametrize("name", [RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_round_trips_arbitrary_text(name, texts):
    assert_round_trip(texts, name)


def test_matches_tiktoken_for_all_assigned_unicode_characters():
    chars = map(chr, range(sys.maxunicode + 1))
    samples = [
        f"{char}'s"
        for char in chars
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    assert_round_trip(
        ["".join(samples[i : i + 50]) for i in range(0, len(samples), 50)]
    )


def test_round_trips_very_long_pre_tokens():
    assert_round_trip(
        ["a" * 20_001, " " * 5000 + "x", generate_text(1, 3000).replace(" ", "")]
    )


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        tokenizers()[0].decode(pa.array([np.array([50_256], "<u4").tobytes()]))
    with pytest.raises(ValueError, match="each single byte"):
        bpe.Vocabulary({b"a": 0})


def test_encodes_and_decodes_edge_case_rows(spark):
    texts = [None, "", "Hello, world", "Hello, world", "a long text " * 150_000]
    docs, (vocabulary, _) = (
        table(spark, "documents", [(None, x) for x in texts]),
        tokenizers(),
    )
    actual = rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert [row["token_ids"] for row in actual] == list(map(expected_ids, texts))
    assert [row["n_tokens"] for row in actual] == [0, 0, 3, 3, 450_001]
    assert [row["decoded"].decode() for row in actual] == [text or "" for text in texts]
