"""Write web pages to WARC archives with payload deduplication, and read them back.

Executors stream the files directly, so the directory must be on a file system that all executors
can access and that Arrow supports, such as a mounted volume, HDFS or an object store.
"""

import datetime as dt
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unix_seconds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tradeassay.functions.columns import named
from tradeassay.llm import warc_format
from tradeassay.llm.batches import apply_arrow_udf, sanitised_text
from tradeassay.scaling.skew import attach, join_sparse_lookup, filter_by_keys
from tradeassay.scaling.staging import written
from tradeassay.sources import storage

_RECORD_SCHEMA = (
    "page_id long, url string, captured_at string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, archive string, offset long, length long"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_EPOCH = dt.datetime(1970, 1, 1)
_BUFFER_BYTES = 2**20
# Maximum number of fetched payloads that a task holds in memory at a time.
_FETCH_ROWS = 64


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits that refer to it. Returns a materialised file
    manifest with ``archive``, ``n_records`` and ``n_bytes``. Each file is renamed to its final path
    only once complete, and task retries are idempotent, writing the same bytes to the same paths.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace
    and other unsafe URL characters are percent-encoded. Missing timestamps default to 1970-01-01.
    Null ids sort lowest, and rows tied for the largest id are all written as responses. Empty
    input produces no files. Other columns are ignored.
    """
    if storage.exists(pages.sparkSession, folder):
        raise FileExistsError(f"Archives are never overwritten: {folder}")
    seconds = (
        unix_seconds(named(time_column).cast("timestamp")) if time_column else lit(0)
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    capture = struct(
        col("page_id").cast("long").alias("page_id"),
        sanitised_text("url").alias("url"),
        coalesce(seconds, lit(0)).alias("seconds"),
    )
    captures_df = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    originals_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return written(
        join_sparse_lookup(captures_df, originals_df, ["content"])
        .sortWithinPartitions("capture", "content")
        .mapInArrow(
            partial(_write_partition, folder, archive_bytes),
            "archive string, n_records long, n_bytes long",
        )
    )


def read_archives(manifest_df: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from the files in the ``archive`` column, one task per file.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, even for a revisit, whose
    ``refers_to`` is the response's page id. ``offset`` and ``length`` locate the record in its
    file. Response payloads are always validated against their digests, and a corrupt archive fails
    the job. If ``payloads`` is true, they are also returned in the binary ``payload`` column.
    """
    schema = StructType.fromDDL(
        _RECORD_SCHEMA + (", payload binary" if payloads else "")
    )
    paths_df = manifest_df.select("archive")
    repartitioned_df = paths_df.repartitionByRange(max(paths_df.count(), 1), "archive")
    return repartitioned_df.mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    )


def fetch_payloads(requested_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Add a ``payload`` column to ``requested_df``, reading only the matching response records.

    ``index_df`` lists records in the format returned by ``read_archives``. ``requested_df`` is any
    DataFrame with a ``payload_digest`` column, such as the index filtered to one site. A revisit
    resolves to its response's payload. The payload is null if the digest is null or matches no
    response in the index. A record missing from its indexed location fails the job. All rows are
    preserved, including duplicates, empty input gives empty output, and an existing ``payload``
    column is replaced.
    """
    join_keys = ["payload_digest"]
    locations_df = (
        index_df.where(col("record_type") == "response")
        .groupBy(*join_keys)
        .agg(F.min(struct("archive", "offset", "length", *join_keys)).alias("place"))
    )
    captures_df = requested_df.select(*join_keys, struct("*").alias("capture"))
    joined_df = attach(
        captures_df, filter_by_keys(locations_df, requested_df, join_keys), join_keys
    ).sortWithinPartitions("place")
    payload_struct = apply_arrow_udf(
        _read_payloads, "payload binary", col("place"), max_rows=_FETCH_ROWS
    )
    passthrough_columns = (
        name for name in requested_df.columns if name.lower() != "payload"
    )
    return joined_df.select(
        *(col("capture")[name].alias(name) for name in passthrough_columns),
        payload_struct["payload"].alias("payload"),
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it.

    Spark's local paths may omit the ``file:`` scheme and are not percent-encoded.
    """
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _write_partition(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context, (filesystem, base_path) = TaskContext.get(), _resolve_path(folder)
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    records = (_record(**page) for chunk in chunks for page in chunk.to_pylist())
    for file_index, first_record in enumerate(records):
        filename = f"part-{task_context.partitionId():05d}-{file_index:04d}.warc.gz"
        temp_path = f"{base_path}/.{filename}.{task_context.taskAttemptId()}.open"
        filesystem.create_dir(base_path)
        n_records = n_bytes = 0
        with filesystem.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                n_records, n_bytes = n_records + 1, n_bytes + len(record)
                if n_bytes >= archive_bytes:
                    break
        filesystem.move(temp_path, f"{base_path}/{filename}")
        manifest_entry = {
            "archive": f"{folder}/{filename}",
            "n_records": n_records,
            "n_bytes": n_bytes,
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def _record(
    content: str, capture: dict, payload: bytes, original: dict | None
) -> bytes:
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    record_id, url, date = _build_record_identity(content, **capture)
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{warc_format.payload_digest(payload)}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        warc_headers |= dict(
            zip(header_names, _build_record_identity(content, **original), strict=True)
        )
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if is_revisit else payload
    )
    return warc_format.build_compressed_record(warc_headers, block)


def _build_record_identity(
    content_hash: str, page_id: int | None, url: str, seconds: int
) -> tuple[str, str, str]:
    """Return a capture's record id, URL and date.

    The values are deterministic, so any task can compute a revisit's reference to its original.
    """
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {seconds} {page_id} {content_hash}"
    )
    date = (_EPOCH + dt.timedelta(seconds=seconds)).isoformat()
    return (
        f"<{record_id.urn}>",
        quote(url, string.punctuation) or _PLACEHOLDER_URL,
        f"{date}Z",
    )


def _read_partition(schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> Iterator:
    buffered_rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        for row in _read_archive(archive):
            buffered_rows.append(row)
            buffered_bytes += row["length"] + len(row["payload"] or b"")
            if buffered_bytes >= 4 * _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_archive(archive: str) -> Iterator[dict]:
    filesystem, path = _resolve_path(archive)
    with filesystem.open_input_stream(path, None, _BUFFER_BYTES) as stream:
        for offset, length, warc_headers, block in warc_format.read_records(stream):
            if warc_headers.get("warc-type") in ("response", "revisit"):
                location = {"archive": archive, "offset": offset, "length": length}
                yield _parse_capture(warc_headers, block) | location


def _read_payloads(places: pa.Array) -> list[list[bytes | None]]:
    """Read the payloads at a batch of locations, opening each file and reading each record once."""
    locations = [
        location and tuple(location.values()) for location in places.to_pylist()
    ]
    payloads = {}
    for archive, archive_locations in groupby(
        sorted(set(locations) - {None}), itemgetter(0)
    ):
        filesystem, path = _resolve_path(archive)
        with filesystem.open_input_file(path) as archive_file:
            payloads |= {
                location: _read_payload_at(archive_file, *location)
                for location in archive_locations
            }
    return [list(map(payloads.get, locations))]


def _read_payload_at(
    archive_file: pa.NativeFile, archive: str, offset: int, length: int, digest: str
) -> bytes:
    for *_, warc_headers, block in warc_format.read_records(
        io.BytesIO(archive_file.read_at(length, offset))
    ):
        if (capture := _parse_capture(warc_headers, block))["payload_digest"] == digest:
            return capture["payload"]
    raise warc_format.DamagedArchiveError(
        f"{archive} lacks the indexed record at byte {offset}."
    )


def _parse_capture(warc_headers: dict[str, str], block: bytes) -> dict:
    http_headers, payload = warc_format.parse_message(block)
    is_response = warc_headers["warc-type"] == "response"
    algorithm, _, expected_digest = warc_headers.get(
        "warc-payload-digest", ""
    ).partition(":")
    digest = warc_format.payload_digest(payload) if is_response else expected_digest
    if algorithm == "sha1" and digest != expected_digest:
        raise warc_format.DamagedArchiveError(
            f"Wrong digest in {warc_headers.get('warc-record-id')}"
        )
    return {
        "page_id": _parse_optional_int(warc_headers.get("page-id")),
        "url": warc_headers.get("warc-target-uri"),
        "captured_at": warc_headers.get("warc-date"),
        "record_type": warc_headers["warc-type"],
        "payload_bytes": (
            len(payload)
            if is_response
            else _parse_optional_int(http_headers.get("content-length"))
        ),
        "payload_digest": digest,
        "refers_to": _parse_optional_int(warc_headers.get("refers-to-page-id")),
        "payload": payload if is_response else None,
    }


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
