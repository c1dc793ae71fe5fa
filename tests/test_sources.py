"""Tests for CSV import and export, versioned tables and the lookup store."""

import csv
import datetime as dt
import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    BASE_DATE,
    BASE_TIMESTAMP,
    assert_same_rows,
    by,
    make_transaction,
    make_feed_line,
    frame,
    rows,
    read_table_rows,
    make_transfer,
    write_tables,
)
from tradeassay.plans.ledger import ledger_csv_roundtrip, ledger_ingest
from tradeassay.session import make_temp_path, session_settings, get_checkpoint_dir
from tradeassay.sources import files, storage
from tradeassay.sources.deliveries import split_by_arrival
from tradeassay.sources.files import read_csv, read_table, write_csv
from tradeassay.sources.schemas import DEAL_COLUMNS, TABLE_SCHEMAS
from tradeassay.sources.storage import MissingInputError
from tradeassay.stores.day_log import DayLog
from tradeassay.stores.indexed_ledger import IndexedLedger
from tradeassay.stores.versioned import VersionedTable

EDGE_CASE_TEXTS = [
    "a\r\nb",
    "\n",
    "\r",
    '"',
    '\\"',
    "a\\",
    " a ",
    "",
    None,
    "#x",
    "null",
    "é,",
    "\0",
]


def make_key_value_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "id string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), "id string, value int", ["id"], compact_after=3
    )


def test_csv_roundtrip_preserves_special_characters_and_precision(spark, tmp_path):
    ledger = [
        make_transaction(
            f"T{i}", vendor_id=text, payment_method=text, volume_mt=0.1 * i + 1e-17
        )
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    ledger.append(
        make_transaction(
            "transaction_id", txn_date=dt.date(1400, 2, 28), total_value_usd=1.5e300
        )
    )
    write_csv(frame(spark, "ledger", ledger), str(tmp_path / "ledger.csv"))
    assert by(read_table(spark, str(tmp_path), "ledger"), "transaction_id") == {
        row["transaction_id"]: row for row in ledger
    }
    parsed_vendor_ids = {}
    for part_file in (tmp_path / "ledger.csv").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            for row in csv.DictReader(csv_file):
                parsed_vendor_ids[row["transaction_id"]] = row["vendor_id"]
    assert parsed_vendor_ids == {
        row["transaction_id"]: row["vendor_id"] or "" for row in ledger
    }


def test_csv_export_uses_crlf_and_preserves_embedded_newlines(spark, tmp_path):
    texts = ["a\r\nb", "c\nd", 'e\r"', "\uffff", " f\\ "]
    ledger = [{"transaction_id": text, "is_fraud_ground_truth": 1} for text in texts]
    data_dir = write_tables(
        tmp_path, ledger=[*ledger, make_transaction("G", is_fraud_ground_truth=None)]
    )
    assert rows(ledger_csv_roundtrip(spark, data_dir, data_dir)) == read_table_rows(
        data_dir, "ledger"
    )
    (part_file,) = (tmp_path / "exchange" / "ledger.csv").glob("*.csv")
    fields = ['"a\r\nb"', '"c\nd"', '"e\r"""', "\uffff", " f\\ "]
    records = [
        ",".join(TABLE_SCHEMAS["ledger"]),
        *(field + "," * 10 + "1" for field in fields),
    ]
    records.append("G,2023-03-01,V1,Japan,Copper,3.0,8000.0,8100.0,24300.0,Wire,")
    assert (
        part_file.read_bytes()
        == "".join(record + "\r\n" for record in records).encode()
    )


def test_csv_export_writes_one_header_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_CSV_ROWS_PER_FILE", 2)
    files.write_strict_csv(
        spark.range(6, numPartitions=2).filter("id > 2"), str(tmp_path / "out")
    )
    contents = [
        part_file.read_bytes() for part_file in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert contents == [b"id\r\n", b"id\r\n3\r\n4\r\n", b"id\r\n5\r\n"]


def test_spreadsheet_export_columns_are_matched_by_header(spark, tmp_path):
    headers = ",".join(name.title() for name in DEAL_COLUMNS[2:])
    text = f"Date,Our Note,Transaction_ID,{headers}\r\n"
    text += "2023-03-01 00:00:00,checked,A,V1,Japan,Copper,3,8000,8100,24300,Wire\r\n"
    (tmp_path / "ledger.csv").write_bytes(text.encode("utf-8-sig"))
    expected = make_transaction("A", is_fraud_ground_truth=None)
    assert rows(read_table(spark, str(tmp_path), "ledger")) == [expected]
    all_columns_df = read_table(spark, str(tmp_path), "ledger", extra_columns=True)
    assert rows(all_columns_df) == [expected | {"Our Note": "checked"}]


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_missing_column_raises_error(spark, tmp_path, kind):
    renamed_df = frame(spark, "ledger", [make_transaction("A")]).withColumnRenamed(
        "vendor_country", "country"
    )
    renamed_df.write.option("header", True).save(str(tmp_path / f"ledger.{kind}"), kind)
    with pytest.raises(MissingInputError, match="lacks the columns vendor_country"):
        read_table(spark, str(tmp_path), "ledger")


def test_feed_supports_multiline_records_with_stable_ids(spark, tmp_path):
    multiline = make_feed_line(
        0, make_transaction("A", vendor_country='"Korea,\r\n""South"""')
    )["csv_line"]
    records = [
        multiline,
        "",
        'a stray " quote',
        make_feed_line(0, make_transaction("B"))["csv_line"],
    ]
    (tmp_path / "ledger_feed").mkdir()
    (tmp_path / "ledger_feed" / "b.csv").write_bytes("\n".join([*records, ""]).encode())
    first_read = by(
        read_table(spark, str(tmp_path), "ledger_feed"), "line_id", "csv_line"
    )
    assert [first_read[line_id] for line_id in sorted(first_read)] == records
    (tmp_path / "ledger_feed" / "a.csv").write_text("another file\n" * 50)
    second_read = by(
        read_table(spark, str(tmp_path), "ledger_feed"), "line_id", "csv_line"
    )
    assert first_read.items() < second_read.items()
    ingested = by(
        ledger_ingest(spark, str(tmp_path)), "transaction_id", "vendor_country"
    )
    assert ingested == {"A": 'Korea,\r\n"South"', "B": "Japan"}


def test_feed_files_are_read_in_line_order(spark, tmp_path):
    lines = ["transaction_id,txn_date", *(f'T{i},"open quote' for i in range(500))]
    feed_file = tmp_path / "ledger_feed" / "desk" / "deals.csv"
    feed_file.parent.mkdir(parents=True)
    feed_file.write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    os.utime(feed_file, (0, BASE_TIMESTAMP.replace(tzinfo=dt.UTC).timestamp()))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        feed_df = read_table(spark, str(tmp_path), "ledger_feed")
        actual = by(feed_df, "line_id")
    assert dict(feed_df.dtypes) == TABLE_SCHEMAS["ledger_feed"]
    assert [actual[line_id]["csv_line"] for line_id in sorted(actual)] == lines
    assert {row["received_at"] for row in actual.values()} == {BASE_TIMESTAMP}


def test_saved_responses_are_read_as_whole_files(spark, tmp_path):
    payloads = ['{\n"data": []\n}', "<html>"]
    (tmp_path / "flow_responses").mkdir()
    for i, payload in enumerate(payloads):
        (tmp_path / "flow_responses" / f"{i}.json").write_text(
            payload, encoding="utf-8-sig"
        )
    responses_df = read_table(spark, str(tmp_path), "flow_responses")
    assert dict(responses_df.dtypes) == TABLE_SCHEMAS["flow_responses"]
    assert set(by(responses_df, "response_id", "payload").values()) == set(payloads)


def test_outlier_dates_do_not_skew_arrival_batches(spark):
    dates = [
        dt.date.min,
        *(BASE_DATE + dt.timedelta(n) for n in range(7)),
        dt.date.max,
        None,
    ]
    ledger_df = frame(
        spark,
        "ledger",
        [make_transaction(str(n), txn_date=date) for n, date in enumerate(dates)],
    )
    batches = split_by_arrival(ledger_df, "txn_date", 3)
    actual = ["".join(sorted(by(batch_df, "transaction_id"))) for batch_df in batches]
    assert actual == ["012", "345", "6789"]


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_csv(spark, str(tmp_path / "nowhere"), "id string")
    with pytest.raises(MissingInputError, match="ledger.parquet"):
        read_table(spark, str(tmp_path), "ledger")


def test_upsert_replaces_rows_and_retains_old_versions(spark, table):
    assert (table.version, rows(table.read())) == (-1, [])
    table.replace(make_key_value_df(spark, a=1, b=1))
    table.add(make_key_value_df(spark, b=2, c=2))
    table.add(make_key_value_df(spark, c=None))
    assert by(table.read(), "id", "value") == {"a": 1, "b": 2, "c": None}
    assert_same_rows(
        rows(VersionedTable.open(spark, table.path).read()), rows(table.read())
    )
    assert by(table.read(version=1), "id", "value") == {"a": 1, "b": 2, "c": 2}
    table.replace(make_key_value_df(spark, z=9))
    assert by(table.read(), "id", "value") == {"z": 9}


def test_lookup_returns_latest_rows_for_requested_keys(spark, table):
    keys_df = make_key_value_df(spark, a=0, b=0, unknown=0)
    assert rows(table.lookup(keys_df)) == []
    table.replace(make_key_value_df(spark, a=1, b=1, c=1))
    table.add(make_key_value_df(spark, b=None, c=2))
    assert by(table.lookup(keys_df.union(keys_df)), "id", "value") == {
        "a": 1,
        "b": None,
    }


def test_lookup_pushes_down_key_range_filter(spark, table, capsys):
    table.replace(make_key_value_df(spark, a=1, x=1))
    table.lookup(make_key_value_df(spark, x=0, z=0)).explain("formatted")
    assert "GreaterThanOrEqual(id,x), LessThanOrEqual(id,z)" in capsys.readouterr().out
    assert rows(table.lookup(make_key_value_df(spark))) == []


def test_lookup_handles_edge_case_keys(spark, table):
    keys = ["", " a", "a\r\n\\", "\0", "\uff5e", "\U0001f30d"]
    table.replace(make_key_value_df(spark, **dict.fromkeys(keys, 1)))
    for key in keys:
        assert by(table.lookup(make_key_value_df(spark, **{key: 0})), "id").keys() == {
            key
        }


def test_superseded_folders_are_no_longer_read(spark, table):
    table.replace(make_key_value_df(spark, a=1))
    table.add(make_key_value_df(spark, b=2))
    assert table.superseded_folders() == []
    table.replace(make_key_value_df(spark, c=3))
    superseded = table.superseded_folders()
    assert len(superseded) == 2
    assert not any(
        folder in path for folder in superseded for path in table.read().inputFiles()
    )


def test_date_partitioned_log_reads_only_requested_partitions(spark, tmp_path):
    records = [
        make_transfer("old", -2_000),
        make_transfer("eve", -13),
        make_transfer("new", -12),
    ]
    df = frame(spark, "transfers", records)
    epoch_day = (BASE_DATE - dt.date(1970, 1, 1)).days
    log = DayLog(spark, str(tmp_path), df.schema, "made_at")
    assert log.append(df.filter("amount < 0")) == set()
    assert log.append(df) == {epoch_day - 83, epoch_day - 1, epoch_day}
    assert rows(log.read([epoch_day, epoch_day + 1])) == records[2:]
    assert all(
        f"period={epoch_day}" in path for path in log.read([epoch_day]).inputFiles()
    )


def test_reads_stay_bounded_after_many_batches(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint", compact_after=4)
    versions = range(99, 2_000, 100)
    for version in versions:
        table.add(spark.range(version, version + 1, numPartitions=1), version)
    assert sorted(by(table.read(version=1_250), "id")) == list(versions[:12])
    assert sorted(by(table.read_changes(after=1_700), "id")) == list(versions[17:])

    list_calls, list_names = [], storage.list_names
    monkeypatch.setattr(
        storage,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    current_df = table.read()
    assert sorted(by(current_df, "id")) == list(versions)
    assert len({os.path.dirname(path) for path in current_df.inputFiles()}) <= 4
    assert len(list_calls) <= 2 + 4


def test_committed_version_is_not_overwritten(spark, table):
    table.add(make_key_value_df(spark, a=1), version=0)
    table.add(make_key_value_df(spark, a=2), version=0)
    assert by(table.read(), "id", "value") == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_key_value_df(spark, a=1))
    failing_expr = when(col("id") == "a", 2).otherwise(raise_error("executor lost"))
    with pytest.raises(Exception, match="executor lost"):
        table.add(make_key_value_df(spark, a=0, b=0).withColumn("value", failing_expr))
    assert (table.version, by(table.read(), "id", "value")) == (0, {"a": 1})


def test_changes_are_compacted_into_snapshot(spark, table):
    for version in range(4):
        table.add(make_key_value_df(spark, a=version, **{f"new{version}": version}))
    assert by(table.read(), "id", "value") == {
        "a": 3,
        "new0": 0,
        "new1": 1,
        "new2": 2,
        "new3": 3,
    }
    assert all("snapshot" in path for path in table.read().inputFiles())


def test_date_lookup_prunes_quarter_partitions(spark, tmp_path):
    dates = {
        "winter": dt.date(2023, 3, 31),
        "spring": dt.date(2023, 4, 1),
        "undated": None,
    }
    ledger = [make_transaction(name, txn_date=date) for name, date in dates.items()]
    store = IndexedLedger.write(frame(spark, "ledger", ledger), str(tmp_path / "store"))
    assert_same_rows(rows(store.by_vendor("V1")), ledger)
    for part_file in (tmp_path / "store" / "txn_quarter=20232").glob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        part_file.write_bytes(b"not parquet")
    assert rows(store.by_dates(dt.date(2022, 12, 1), dates["winter"])) == ledger[:1]


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_temp_path(spark, "job")
    second_path = make_temp_path(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
