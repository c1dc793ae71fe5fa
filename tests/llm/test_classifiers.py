"""Test the language and quality classifiers: model maths, held-out accuracy and edge cases."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import table, write_corpus
from tests.support import by, rows, read_table_rows
from tradeassay.llm import language, quality, queries
from tradeassay.llm.sampling import stratified_sample


def get_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_stratified_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "if(id < 20, 'rare', 'common') AS label"
    )
    sample = by(stratified_sample(docs, docs, 200), "doc_id")
    assert 80 < len(sample) <= 200
    assert [sample[doc_id]["weight"] for doc_id in range(20)] == [1.0] * 20
    assert (
        by(stratified_sample(docs.union(docs), docs.repartition(3), 200), "doc_id")
        == sample
    )


def test_string_kernel_counts_distinct_shared_ngrams_of_all_lengths():
    texts = ["Banana bread", "BANDANA, 12"]
    padded = [" banana bread ", " bandana     "]
    ngrams = [
        {text[i : i + n] for n in range(1, 5) for i in range(len(text) - n + 1)}
        for text in padded
    ]
    presence = language.ngram_presence_matrix(
        pa.array(texts), language.StringKernelConfig(hash_bits=20)
    )
    assert (presence @ presence.T).tolist() == [
        [len(a & b) for b in ngrams] for a in ngrams
    ]


def test_language_accuracy_on_held_out_documents(spark, sample_data):
    predictions = by(queries.document_languages(spark, sample_data), "doc_id")
    docs = read_table_rows(sample_data, "documents")
    assert all(
        row["held_out"] == (get_fold(doc_id, 3) == 1)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    held_out = [doc for doc in docs if predictions[doc["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        > 0.98
    )


def test_language_classifier_handles_edge_case_rows(spark):
    english = "the weather is there with them"
    russian = "погода сегодня очень хорошая"
    train_rows = [
        (1, english, "en"),
        (2, russian, "ru"),
        (3, None, "xx"),
        (None, "zzz", "yy"),
    ]
    eval_rows = [
        (4, "", None),
        (5, "12 !?", "en"),
        (6, "ПОГОДА", "en"),
        (7, "there " * 300_000),
    ]
    docs = table(spark, "documents", train_rows + eval_rows + train_rows[:1])
    model = language.fit(docs.filter("doc_id IS NULL OR doc_id < 6"))
    predictions = rows(
        language.predict_language(docs.filter("doc_id IS NOT NULL"), model)
    )
    assert model.languages == ("en", "ru")
    assert [
        row["lang_pred"] for row in predictions
    ] == "en ru und und und ru en en".split()
    assert [row["score"] for row in predictions[2:5]] == [0.0] * 3
    assert predictions[0] == predictions[-1]
    filtered_df = language.filter_by_language_score(docs, model, min_score=0.8)
    assert rows(filtered_df) == rows(docs.filter("doc_id IN (1, 2, 6, 7)"))


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = table(spark, "documents", [(1, "words"), (2, "123"), (3, None)])
    model = language.fit(docs)
    assert {
        row["lang_pred"] for row in rows(language.predict_language(docs, model))
    } == {"und"}
    assert list(by(language.filter_by_language_score(docs, model), "doc_id")) == [1]


def test_factorization_machine_margins_match_explicit_pairwise_sum():
    texts = pa.array(["One two two THREE!", ""])
    metadata = pa.array([5, -7])
    features = quality.features(16, texts, metadata)
    rng = np.random.default_rng(0)
    weights = rng.normal(size=300)
    factors = rng.normal(size=(4, 300))
    model = quality.QualityModel((), None, None, np.array([0.5]), weights, factors)
    expected = []
    for start, end in itertools.pairwise(features.bounds):
        entries = list(
            zip(features.columns[start:end], features.values[start:end].tolist())
        )
        pairs = itertools.combinations(entries, 2)
        interaction = sum(
            factors[:, i] @ factors[:, j] * x * y for (i, x), (j, y) in pairs
        )
        expected.append(0.5 + sum(weights[i] * x for i, x in entries) + interaction)
    assert quality.margins(model, features)[0] == pytest.approx(expected)


def test_quality_classifier_learns_word_metadata_interactions(spark):
    cases = [("yes", "a", 1), ("yes", None, 0), ("nay", "a", 0), ("nay", None, 1)] * 10
    docs = table(
        spark,
        "documents",
        [(n, text, None, source) for n, (text, source, _) in enumerate(cases)],
    )
    labels = table(spark, "labels", [(n, label) for n, (*_, label) in enumerate(cases)])
    scores = by(
        quality.score(docs, quality.fit(docs, labels, ["source"])), "doc_id", "score"
    )
    assert [round(scores[n]) for n in range(40)] == [label for *_, label in cases]


def test_quality_recall_per_class_on_held_out_documents(spark, sample_data):
    scored = by(queries.quality_scores(spark, sample_data), "doc_id")
    assert all(
        row["held_out"] == (get_fold(doc_id, 4) == 2) for doc_id, row in scored.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in scored.values())
    held_out = [
        row
        for row in read_table_rows(sample_data, "labels")
        if get_fold(row["doc_id"], 4) == 2
    ]
    for label in (0, 1):
        class_doc_ids = [row["doc_id"] for row in held_out if row["quality"] == label]
        predictions = [scored[doc_id]["predicted"] for doc_id in class_doc_ids]
        assert predictions.count(label) > 0.9 * len(predictions)


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (1, 1), (2, 0), (3, None), (None, 0), (9, 1)]]
)
def test_quality_classifier_handles_edge_case_rows(spark, labels):
    texts = [(1, "A plain sentence."), (2, None), (3, ""), (None, "so " * 400_000)]
    docs = table(spark, "documents", texts + texts[:1])
    model = quality.fit(docs, table(spark, "labels", labels))
    scores = [row["score"] for row in rows(quality.score(docs, model))]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[4] and scores[1] == scores[2]
    assert scores[0] > 0.7 > scores[1] if labels else set(scores) == {0.5}


def test_held_out_labels_and_source_column_do_not_leak_into_predictions(
    spark, small_data, tmp_path
):
    docs = [
        doc
        | {"source": None}
        | ({"lang": "xx"} if get_fold(doc["doc_id"], 3) == 1 else {})
        for doc in reversed(read_table_rows(small_data, "documents"))
    ]
    labels = [
        (row["doc_id"], row["quality"] ^ (get_fold(row["doc_id"], 4) == 2))
        for row in read_table_rows(small_data, "labels")
    ]
    modified_dir = write_corpus(
        tmp_path, documents=[doc.values() for doc in docs], labels=labels
    )
    for query in (queries.document_languages, queries.quality_scores):
        assert by(query(spark, modified_dir), "doc_id") == by(
            query(spark, small_data), "doc_id"
        )
