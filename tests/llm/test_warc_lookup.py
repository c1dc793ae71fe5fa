"""WARC payloads are fetched by their offsets in the capture index. All pages are synthetic."""

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, reverse

from tests.llm.corpus import CONFLICTING_COLUMNS, sort_rows, generate_text, table
from tests.support import by, rows
from tradeassay.llm import warc
from tradeassay.llm.capture_index import index_captures

PAGES = [
    (n, f"http://a.org/{n % 7}", generate_text(n, 20) if n % 2 else "copy é")
    for n in range(150)
]
PAGES += [
    (150, None, None),
    (151, "http://b.org", ""),
    (None, "http://b.org", generate_text(0, 50_000)),
]
PAGES += PAGES[:2]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("lookup") / "archives")
    archives = warc.write_archives(
        table(spark, "pages", PAGES), archive_dir, archive_bytes=30_000
    )
    return index_captures(warc.read_archives(archives, payloads=False))


def test_fetches_payload_for_every_capture(index, as_if_huge):
    captures = index.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "place", "payload"]}
    )
    actual = rows(warc.fetch_payloads(captures, index))
    expected = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert sort_rows((row["page_id"], row["payload"]) for row in actual) == sort_rows(
        expected
    )
    assert {
        row[name] for row in actual for name in [*CONFLICTING_COLUMNS, "place"]
    } == {"extra"}


def test_revisit_resolves_only_if_its_response_is_indexed(index):
    revisit = index.filter("page_id = 2")
    actual = by(warc.fetch_payloads(revisit, index), "refers_to", "payload")
    assert actual == {148: "copy é".encode()}
    assert by(warc.fetch_payloads(revisit, revisit), "refers_to", "payload") == {
        148: None
    }


def test_empty_input_returns_no_rows(index):
    assert rows(warc.fetch_payloads(index.filter("page_id < 0"), index)) == []


def test_payload_digest_mismatch_fails_the_job(index):
    stale_index = index.filter("page_id = 3").withColumn(
        "payload_digest", reverse("payload_digest")
    )
    with pytest.raises(PythonException, match="lacks the indexed record"):
        warc.fetch_payloads(stale_index, stale_index).collect()
