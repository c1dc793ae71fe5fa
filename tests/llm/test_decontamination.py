"""Test that winnowing finds exactly the same matching windows as a brute-force search."""

import random

import pytest

from tests.llm.corpus import sort_rows, generate_text, table, words
from tests.llm.test_words import reference_words
from tests.support import by, rows
from tradeassay.llm.decontamination import (
    WinnowingConfig,
    benchmark_overlap,
    drop_contaminated,
)
from tradeassay.llm.words import BY_PUNCTUATION


def brute_force_overlap(doc_id, text, items):
    doc_words = reference_words(text, BY_PUNCTUATION)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text, BY_PUNCTUATION)
        window_size = min(len(item_words), 13)
        windows = {
            tuple(item_words[i : i + window_size])
            for i in range(len(item_words) - window_size + 1)
        }
        for i in range(len(doc_words) - window_size + 1 if window_size else 0):
            if tuple(doc_words[i : i + window_size]) in windows:
                hit_positions.update(range(i, i + window_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        doc_id,
        len(doc_words),
        len(hit_positions),
        sorted(hit_positions),
        item_ids,
        0 < 20 * len(hit_positions) >= len(doc_words),
    )


def assert_matches_brute_force(spark, docs, items, settings):
    tables = table(spark, "documents", docs), table(spark, "benchmark", items)
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            [i for span in row.spans for i in range(span.start, span.end)],
            row.item_ids,
            row.contaminated,
        )
        for row in benchmark_overlap(*tables, settings).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        brute_force_overlap(*doc, items) for doc in docs
    )


def make_repetitive_corpus():
    """Build a corpus with a tiny vocabulary, so k-gram ties and chance matches are frequent."""
    rng = random.Random(1)

    def random_text(count):
        return " ".join(rng.choices(["a", "B,", "é"], [8, 8, 1], k=count))

    items = [
        (item_id, random_text(count))
        for item_id, count in enumerate([5, 8, 9, 12, 13, 14] + [40] * 8)
    ]
    items += [(None, random_text(30)), (50, None), (51, "?!"), items[3], (52, "Lonely")]
    docs = [(doc_id, random_text(rng.randrange(300))) for doc_id in range(60)]
    docs += [
        (60, None),
        (61, ""),
        (None, items[6][1]),
        (1, items[4][1]),
        docs[2],
        (62, "LONELY."),
    ]
    return docs, items


@pytest.mark.parametrize("gram_words", [3, 8])
def test_matches_brute_force_on_repetitive_text_and_edge_cases(spark, gram_words):
    assert_matches_brute_force(
        spark, *make_repetitive_corpus(), WinnowingConfig(gram_words=gram_words)
    )


def test_matches_brute_force_with_skew_and_broadcast_disabled(spark, as_if_huge):
    docs, items = make_repetitive_corpus()
    assert_matches_brute_force(
        spark, docs + [(99, items[7][1])] * 40, items, WinnowingConfig()
    )


def test_window_size_and_contamination_threshold_boundaries(spark):
    item_words = words("item", 30)
    twelve_words = " ".join(item_words[5:17])
    thirteen_words = " ".join(item_words[5:18])
    docs = [
        (1, f"{generate_text(1, 10)} {twelve_words}"),
        (
            2,
            f"{item_words[17]} {generate_text(2, 246)} {thirteen_words.upper().replace(' ', '; ')}",
        ),
        (3, f"{generate_text(3, 248)} {thirteen_words}"),
        (4, f"{'filler ' * 400_000}{thirteen_words}"),
    ]
    tables = table(spark, "documents", docs), table(
        spark, "benchmark", [(7, " ".join(item_words))]
    )
    overlaps = by(benchmark_overlap(*tables), "doc_id")
    assert [overlaps[doc_id]["n_hit"] for doc_id in (1, 2, 3, 4)] == [0, 13, 13, 13]
    assert overlaps[4]["spans"] == [{"start": 400_000, "end": 400_013}]
    clean_rows = rows(drop_contaminated(*tables).orderBy("doc_id"))
    assert clean_rows == rows(tables[0].filter("doc_id != 2").orderBy("doc_id"))


def test_shared_prompt_does_not_cause_join_explosion(spark):
    prompt = generate_text("prompt", 12)
    items = [
        (item_id, f"{generate_text(item_id, 5)} {prompt} {item_id} b c d e")
        for item_id in range(20_000)
    ]
    docs = [(doc_id, f"our own {prompt} and so on") for doc_id in range(50_000)]
    docs[7] = (7, items[123][1])
    tables = table(spark, "documents", docs, False), table(
        spark, "benchmark", items, False
    )
    assert by(benchmark_overlap(*tables).filter("n_hit > 0"), "doc_id", "item_ids") == {
        7: ["123"]
    }


def test_repeated_word_in_document_and_benchmark_takes_linear_time(spark):
    docs = table(spark, "documents", [(1, "0 " * 50_000)])
    (overlap,) = rows(
        benchmark_overlap(docs, table(spark, "benchmark", [(2, "0 " * 50_000)]))
    )
    assert (overlap["n_hit"], overlap["item_ids"]) == (50_000, ["2"])


def test_empty_benchmark_flags_no_documents(spark):
    assert_matches_brute_force(
        spark, [(1, generate_text(1, 20)), (2, None)], [], WinnowingConfig()
    )
