"""Tokenization, hashing and shingling match pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words
from tradeassay.llm.shingles import minhash_signatures, intersection_sizes, shingle_sets
from tradeassay.llm.words import BY_PUNCTUATION, BY_WHITE_SPACE, split_words

TEXTS = st.lists(st.text("aAb É\t\x00. 𝄞", max_size=60), min_size=1, max_size=6)
PATTERNS = {
    BY_WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    BY_PUNCTUATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


def reference_words(text, split_mode):
    return re.findall(PATTERNS[split_mode], (text or "").encode().lower().decode())


def reference_shingles(text, shingle_size=5):
    tokens = reference_words(text, BY_WHITE_SPACE)
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts, split_mode):
    tokenized = split_words(pa.array(["skipped", *texts])[1:], split_mode)
    expected = [reference_words(text, split_mode) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spelled(np.arange(len(all_words))).to_pylist() == all_words
    assert (
        len(set(all_words))
        == len(set(tokenized.hashes))
        == len(set(zip(all_words, tokenized.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (69 - i) for i in range(70)]
    assert len(set(split_words(pa.array(variants), BY_WHITE_SPACE).hashes)) == 70


@settings(deadline=None)
@given(st.lists(st.text("ab ", max_size=40), min_size=1, max_size=6), st.integers(1, 5))
def test_intersection_sizes_match_python_sets(texts, shingle_size):
    sets = [reference_shingles(text, shingle_size) for text in texts]
    left, right = (
        shingle_sets(pa.array(side), shingle_size) for side in (texts, texts[::-1])
    )
    assert intersection_sizes(left, right).tolist() == [
        [len(a & b) for b in sets[::-1]] for a in sets
    ]


def test_minhash_estimates_jaccard_similarity_with_independent_hashes():
    texts = [
        " ".join(words(seed, 60) + words(f"{seed} {side}", 10))
        for seed in range(300)
        for side in range(2)
    ]
    signatures = minhash_signatures(shingle_sets(pa.array(texts), 1), 144)
    matches = signatures[::2] == signatures[1::2]
    assert abs(matches.mean() - 0.75) < 0.01
    assert abs(matches.reshape(300, -1, 3).all(axis=2).mean() - 0.75**3) < 0.015
