"""WARC records are valid, survive a write/read round trip, and are indexed in global order."""

import datetime as dt
import gzip
import io
import random
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.corpus import sort_rows, generate_text, table
from tests.support import rows
from tests.test_recovery import inject_task_failures
from tradeassay.llm import warc, warc_format
from tradeassay.llm.capture_index import index_captures, loser_tree_merge
from tradeassay.llm.urls import url_key

# Synthetic page content that mimics a WARC record boundary.
FAKE_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
LONG_TEXT = generate_text(1, 200_000)
PAGES = [
    (1, "https://example.org/a", FAKE_WARC_HEADER),
    (1, "https://example.org/a", FAKE_WARC_HEADER),
    (9, "https://example.org/b c\r\nWARC-Type: x", FAKE_WARC_HEADER),
    (None, "https://example.org/ü", FAKE_WARC_HEADER),
    (3, None, None),
    (4, "", ""),
    (5, "https://example.org/long", LONG_TEXT),
    (5, "https://example.org/long", LONG_TEXT),
]
EXPECTED_RECORDS = [
    (1, "https://example.org/a", "revisit", 9, 37, None),
    (1, "https://example.org/a", "revisit", 9, 37, None),
    (
        9,
        "https://example.org/b%20c%0D%0AWARC-Type:%20x",
        "response",
        None,
        37,
        FAKE_WARC_HEADER.encode(),
    ),
    (None, "https://example.org/%C3%BC", "revisit", 9, 37, None),
    (3, "about:blank", "revisit", 4, 0, None),
    (4, "about:blank", "response", None, 0, b""),
    (
        5,
        "https://example.org/long",
        "response",
        None,
        len(LONG_TEXT),
        LONG_TEXT.encode(),
    ),
    (
        5,
        "https://example.org/long",
        "response",
        None,
        len(LONG_TEXT),
        LONG_TEXT.encode(),
    ),
]


def round_trip(pages, output_dir, **options):
    records = rows(
        warc.read_archives(warc.write_archives(pages, str(output_dir), **options))
    )
    columns = "page_id", "url", "record_type", "refers_to", "payload_bytes", "payload"
    return records, sort_rows(
        tuple(record[name] for name in columns) for record in records
    )


def stored(record):
    content = Path(record["archive"]).read_bytes()
    return gzip.decompress(content[record["offset"] :][: record["length"]])


def test_edge_case_pages_round_trip_and_records_support_random_access(spark, tmp_path):
    pages = table(spark, "pages", PAGES).coalesce(1)
    records, actual = round_trip(pages, tmp_path / "a folder", archive_bytes=700)
    assert actual == sort_rows(EXPECTED_RECORDS)
    assert 1 < len({record["archive"] for record in records}) < len(records)
    headers = {}
    for record in records:
        assert stored(record).startswith(b"WARC/1.1\r\n") and stored(record).endswith(
            b"\r\n\r\n"
        )
        headers[record["page_id"]], _ = warc_format.parse_message(stored(record))
    assert headers[1]["warc-refers-to"] == headers[9]["warc-record-id"]
    assert headers[3]["warc-payload-digest"] == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path / "a folder"))


def test_task_failures_and_payload_skew_do_not_drop_or_duplicate_records(
    spark, as_if_huge, tmp_path
):
    input_rows = [(n, "u", "hot" if n < 90 else f"{n}") for n in range(100)]
    pages = table(spark, "pages", input_rows, clashing=False)
    records, _ = round_trip(inject_task_failures(pages), tmp_path / "warc")
    assert Counter(record["refers_to"] for record in records) == {89: 89, None: 11}
    assert set(map(str, (tmp_path / "warc").iterdir())) == {
        row["archive"] for row in records
    }


def test_small_payloads_are_not_deduplicated_and_timestamps_are_utc(spark, tmp_path):
    capture_time = lit(dt.datetime(2024, 5, 6, 12, tzinfo=dt.UTC))
    pages = table(spark, "pages", [(1, "u", "ab"), (2, "u", "ab")]).withColumn(
        "seen", capture_time
    )
    records, _ = round_trip(
        pages, tmp_path / "warc", time_column="seen", min_revisit_bytes=3
    )
    actual = [(record["record_type"], record["captured_at"]) for record in records]
    assert actual == [("response", "2024-05-06T12:00:00Z")] * 2


def test_truncated_archive_or_record_raises():
    # Both archives are intentionally corrupted.
    record = warc_format.build_compressed_record({"WARC-Type": "response"}, b"block")
    for corrupted in (
        record[:-3],
        gzip.compress(gzip.decompress(record).replace(b"block", b"blk")),
    ):
        with pytest.raises(warc_format.DamagedArchiveError):
            list(warc_format.read_records(io.BytesIO(corrupted)))


@given(st.lists(st.lists(st.tuples(st.integers(0, 9))).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(loser_tree_merge(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls(spark):
    expected = {
        "HTTP://jo@www.Example.org:80/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "https://news.example.org:8443": "org,example,news:8443)/",
        "example.org/a": "org,example)/a",
        None: ")/",
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", url_key(col("url"))).collect()) == expected


def test_capture_index_is_globally_sorted_across_runs_and_ranges(spark):
    rng = random.Random(4)
    paths = rng.choices(["hot", "a", "é", "～", "𝄞"], [4, 1, 1, 1, 1], k=300)
    input_rows = [
        (n, f"http://x.org/{p}", f"202{rng.randrange(5)}-01-01")
        for n, p in enumerate(paths)
    ]
    input_rows += [input_rows[0], (None, None, None)]
    captures = spark.createDataFrame(
        input_rows, "page_id long, url string, captured_at string"
    )
    index = rows(
        index_captures(captures.withColumn("position", lit("x")), range_rows=40)
    )
    index.sort(key=lambda row: row["position"])
    assert [row["position"] for row in index] == list(range(302))
    actual = [(row["page_id"], row["url"], row["captured_at"]) for row in index]
    assert actual == [
        input_rows[-1],
        *sorted(input_rows[:-1], key=lambda row: (*row[1:], row[0])),
    ]
    capture_counts = Counter()
    for row in index:
        capture_counts[row["url_key"]] += 1
        assert row["capture_number"] == capture_counts[row["url_key"]]


def test_corrupt_gzip_error_reports_byte_offset():
    # The record is synthetic, and its second copy is intentionally corrupted.
    record = warc_format.build_compressed_record({"WARC-Type": "resource"}, b"text")
    stream = io.BytesIO(record + b"\0" + record[1:])
    with pytest.raises(
        warc_format.DamagedArchiveError, match=f"byte {len(record)} is corrupt"
    ):
        list(warc_format.read_records(stream))
