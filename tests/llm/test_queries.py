"""Test the queries and pipeline end to end against independent reference implementations."""

import base64
import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    SCHEMAS,
    sort_rows,
    generate_text,
    table,
    write_corpus,
)
from tests.llm.test_bpe import expected_ids
from tests.llm.test_pii import find_spans_with_regex
from tests.support import assert_same_rows, by, rows, read_table_rows
from tradeassay.llm import queries, statements
from tradeassay.session import BROADCAST_BYTES_KEY, session_settings


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.nearest_embeddings, statements.NEAREST_EMBEDDINGS),
        (queries.near_duplicates, statements.NEAR_DUPLICATES),
    ],
    ids=["contamination", "embeddings", "duplicates"],
)
def test_query_matches_duckdb_reference(spark, sample_data, query, statement):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{sample_data}/{name}.parquet'")
        reference = conn.sql(statement)
        expected = [dict(zip(reference.columns, row)) for row in reference.fetchall()]
    assert_same_rows(rows(query(spark, sample_data)), expected)


def test_pii_query_matches_reference_regexes(spark, sample_data):
    actual = by(queries.personal_data(spark, sample_data), "doc_id")
    for doc in read_table_rows(sample_data, "documents"):
        row, spans = actual[doc["doc_id"]], find_spans_with_regex(doc["text"])
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert row["base_sha256"] == sha256(spans_str.encode()) and row[
            "spans"
        ].startswith(spans_str)
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


def test_token_and_shard_queries_match_reference(spark, small_data):
    tokens = by(queries.token_round_trip(spark, small_data), "doc_id")
    shards = by(queries.shuffled_shards(spark, small_data), "doc_id")
    for doc in read_table_rows(small_data, "documents"):
        doc_id = doc["doc_id"]
        ids = expected_ids(doc["text"])
        text = doc["text"].encode()
        assert [*tokens[doc_id].values()] == [
            doc_id,
            len(ids) // 4,
            sha256(ids),
            sha256(text),
        ]
        assert [*shards[doc_id].values()][:4] == [
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "rows",
        ]
    assert {8 * row["slot"] + row["shard"] for row in shards.values()} == set(
        range(len(shards))
    )


def test_written_shards_match_reported_assignments(spark, tmp_path):
    docs = [(n, generate_text(n, 20)) for n in range(20)] + [
        (3, "é"),
        (3, "é"),
        (None, ""),
        (21, None),
    ]
    data_dir = write_corpus(tmp_path, documents=docs)
    shard_dir = tmp_path / "shards"
    report_df = queries.shuffled_shards(spark, data_dir, str(shard_dir)).drop(
        "law", "grown_shard"
    )
    written_docs = pq.read_table(shard_dir).to_pylist()
    assert sort_rows((doc["doc_id"], doc["text"]) for doc in written_docs) == sort_rows(
        docs
    )
    expected = []
    for doc in written_docs:
        text = (doc["text"] or "").encode()
        expected.append(
            (doc["doc_id"], len(text) + 1, zlib.crc32(text), doc["shard"], doc["slot"])
        )
    assert sort_rows(map(tuple, report_df.collect())) == sort_rows(expected)


def test_archive_and_page_text_queries_match_reference(spark, sample_data):
    archived = by(queries.archived_pages(spark, sample_data), "page_id")
    texts = by(queries.page_texts(spark, sample_data), "page_id")
    for page in read_table_rows(sample_data, "pages"):
        page_id = page["page_id"]
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert [*archived[page_id].values()][1:5] == [
            len(payload),
            digest,
            "response",
            None,
        ]
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        assert [*texts[page_id].values()][1:4] == [page["url"], text, len(text)]


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.personal_data,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.shuffled_shards,
        queries.archived_pages,
        queries.token_round_trip,
        queries.near_duplicates,
        queries.document_languages,
        queries.page_texts,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path))) == []


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic test data.
    texts = {
        1: generate_text(1, 100),
        2: generate_text(1, 95),
        3: None,
        4: "1234 ?!",
        5: f"{generate_text(5, 50)} {generate_text('item', 20)}",
        6: f"{generate_text(6, 50)} jo@example.org",
        7: generate_text(7, 1000) * 150,
    }
    docs = [(doc_id, text, "en", None, 0) for doc_id, text in texts.items()]
    docs += [docs[0], (None, generate_text(8, 30))]
    data_dir = write_corpus(
        tmp_path, documents=docs, benchmark=[(1, generate_text("item", 30))]
    )
    encoded = by(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")),
        "doc_id",
        "token_ids",
    )

    outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    ids_per_stage = [
        sorted(output["doc_id"].fill_null(0).to_pylist()) for output in outputs
    ]
    assert ids_per_stage == [
        [0, 1, 1, 2, 5, 6, 7],
        [0, 1, 5, 6, 7],
        [0, 1, 6, 7],
        [0, 1, 6, 7],
    ]
    assert all(
        output.column_names == SCHEMAS["documents"].names + CONFLICTING_COLUMNS
        for output in outputs
    )
    masked = {row["doc_id"]: row for row in outputs[-1].to_pylist()}
    assert {row[name] for row in masked.values() for name in CONFLICTING_COLUMNS} == {
        "extra"
    }
    assert (masked[1]["text"], masked[1]["n_chars"]) == (texts[1], 0)
    assert (masked[6]["text"], masked[6]["n_chars"]) == (
        f"{generate_text(6, 50)} [EMAIL]",
        407,
    )
    assert encoded == {
        doc_id: expected_ids(row["text"]) for doc_id, row in masked.items()
    }


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    data_dir = write_corpus(tmp_path, benchmark=[(1, generate_text("item", 30))])
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    docs = table(
        spark, "documents", [(1, generate_text(1, 30)), (2, generate_text("item", 30))]
    )
    docs.write.parquet(str(interrupted_dir / "near_dedup"))
    (interrupted_dir / "decontamination" / "_temporary").mkdir(parents=True)
    encoded = corpus_pipeline.run(
        spark, data_dir, str(resumed_dir), str(interrupted_dir)
    )
    assert by(encoded, "doc_id", "token_ids") == {1: expected_ids(generate_text(1, 30))}
    assert {stage_dir.name for stage_dir in resumed_dir.iterdir()} == {
        "decontamination",
        "pii",
        "bpe",
    }


def test_results_exceeding_broadcast_limit_join_back_to_input_rows(spark, tmp_path):
    boilerplate = generate_text("plea", 10)
    items = [(n, generate_text(n, 30)) for n in range(20)]
    docs = [(n, generate_text(n % 40, 30)) for n in range(60)]
    pages = [(n, "//a.org", f"<article>{text}<p>{boilerplate}") for n, text in docs]
    data_dir = write_corpus(
        tmp_path, benchmark=items, pages=[*pages, (60, "//b.org", "alone")]
    )
    input_df = table(spark, "documents", docs)
    with session_settings(spark, {BROADCAST_BYTES_KEY: 1000}):
        deduplicated = by(
            corpus_pipeline.deduplicate(spark, input_df, data_dir), "doc_id", "text"
        )
        decontaminated = by(
            corpus_pipeline.decontaminate(spark, input_df, data_dir), "doc_id", "text"
        )
        original_ids = by(
            queries.archived_pages(spark, data_dir), "page_id", "refers_to"
        )
        articles = by(queries.page_texts(spark, data_dir), "page_id", "text")
    assert (deduplicated, decontaminated) == (dict(docs[:40]), dict(docs[20:40]))
    assert original_ids == {n: n + 40 if n < 20 else None for n in range(61)}
    assert articles == dict(docs) | {60: "alone"}
