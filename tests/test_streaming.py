"""Streaming jobs end with the batch result whatever the order of arrival, and survive crashes."""

import datetime as dt
import itertools
import os
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    BASE_DATE,
    BASE_TIMESTAMP,
    make_arrow_table,
    assert_same_rows,
    by,
    make_transaction,
    make_feed_line,
    rows,
    run_reference_sql,
    read_table_rows,
    make_transfer,
    write_tables,
)
from tradeassay.config import Structuring
from tradeassay.operators import feed
from tradeassay.plans import streams
from tradeassay.session import BATCH_BYTES_KEY, session_settings
from tradeassay.sources import storage
from tradeassay.sources.files import read_table
from tradeassay.sources.schemas import TABLE_SCHEMAS, to_ddl
from tradeassay.stores.day_log import DayLog
from tradeassay.stores.versioned import VersionedTable
from tradeassay.streaming import deals, payments, shipments
from tradeassay.streaming.job import StreamJob, read_file_stream


class FileStreamHarness:
    """Delivers rows to a job one file at a time, starting the job anew for each."""

    def __init__(self, spark, folder, table, define_job):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.define_job = define_job
        self.files = 0
        (folder / "inbox").mkdir()

    def deliver(self, records):
        self.files += 1
        path = self.folder / "inbox" / f"{self.files}.parquet"
        pq.write_table(make_arrow_table(self.table, records), path)
        return self.run()

    def run(self):
        stream = read_file_stream(
            self.spark, str(self.folder / "inbox"), to_ddl(TABLE_SCHEMAS[self.table])
        )
        job = self.define_job(stream, str(self.folder))
        job.catch_up()
        return job.result()

    def forget_last_commit(self):
        """Leave things as after a crash between writing a batch's output and noting that down."""
        commits = self.folder / "progress" / "commits"
        for name in (f"{self.files - 1}", f".{self.files - 1}.crc"):
            (commits / name).unlink()


@pytest.mark.parametrize(
    ("name", "table", "define_job"),
    [
        ("stream_rule_alerts", "ledger", deals.rule_alerts),
        ("stream_vendor_velocity", "ledger", deals.vendor_velocity),
        ("stream_ledger_upsert", "ledger_feed", deals.ledger_loading),
        ("stream_rapid_succession", "transfers", payments.rapid_alerts),
        ("stream_structuring_profile", "transfers", payments.structuring_profiles),
        ("stream_daily_totals", "transfers", payments.daily_totals),
    ],
)
def test_shuffled_arrival_and_a_replayed_batch(
    spark, odd_data, tmp_path, name, table, define_job
):
    records = read_table_rows(odd_data, table)
    random.Random(7).shuffle(records)
    inbox = FileStreamHarness(spark, tmp_path, table, define_job)
    inbox.deliver(records[:100])
    inbox.deliver(records[100:-5])
    inbox.forget_last_commit()
    inbox.run()
    assert_same_rows(
        rows(inbox.deliver(records[-5:])), run_reference_sql(name, odd_data)
    )


def test_a_large_batch_is_counted_in_tasks_of_bounded_size(spark, tmp_path, as_if_huge):
    days = [BASE_DATE + dt.timedelta(days=shift) for shift in (0, *[6] * 9, 30)]
    ledger = [
        make_transaction(f"T{vendor}-{number}", vendor_id=f"V{vendor}", txn_date=day)
        for vendor in range(200)
        for number, day in enumerate(days)
    ]
    alerts = FileStreamHarness(
        spark, tmp_path, "ledger", deals.vendor_velocity
    ).deliver(ledger)
    assert by(alerts, "vendor_id", "window_start") == {
        f"V{vendor}": BASE_DATE for vendor in range(200)
    }
    parts = [name.removeprefix("file://") for name in alerts.inputFiles()]
    assert max(pq.read_metadata(part).num_rows for part in parts) <= 25


def test_a_late_message_takes_its_true_place(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path, "transfers", payments.rapid_alerts)

    def alerts_after(*messages):
        return by(inbox.deliver(messages), "transfer_id", "previous_transfer_id")

    assert (
        alerts_after(
            make_transfer("a", 0), make_transfer("d", 48), make_transfer("e", 9_000)
        )
        == {}
    )
    assert alerts_after(make_transfer("b", 24), make_transfer("a", 0)) == {
        "b": "a",
        "d": "b",
    }
    assert alerts_after(make_transfer("c", 30)) == {"b": "a", "c": "b", "d": "c"}
    assert alerts_after(make_transfer("x", 31, entity_id=None)) == {
        "b": "a",
        "c": "b",
        "d": "c",
    }


def test_a_longer_rapid_gap_keeps_the_true_predecessor(spark, tmp_path):
    job = partial(payments.rapid_alerts, settings=Structuring(rapid_hours=48))
    inbox = FileStreamHarness(spark, tmp_path, "transfers", job)
    inbox.deliver(
        [make_transfer("b", 48), make_transfer("c", 72), make_transfer("d", 90)]
    )
    alerts = inbox.deliver([make_transfer("a", 0), make_transfer("e", 144)])
    assert by(alerts, "transfer_id", "previous_transfer_id") == {
        "b": "a",
        "c": "b",
        "d": "c",
    }


def test_a_plan_takes_in_only_the_new_files_of_its_inbox(spark, tmp_path):
    inbox = tmp_path / "landing"
    names = ["first", "second"]
    inbox.mkdir()
    for count, name in enumerate(names, start=1):
        arrived = make_arrow_table(
            "ledger",
            [
                make_transaction(name, vendor_country="Cuba"),
                make_transaction("harmless"),
            ],
        )
        pq.write_table(arrived, inbox / f"{name}.parquet")
        alerts = streams.stream_rule_alerts(
            spark, "no tables", str(tmp_path), inbox=str(inbox)
        )
        assert by(alerts, "transaction_id", "rule") == dict.fromkeys(
            names[:count], "sanction"
        )


def test_a_delivered_deal_gets_the_index_that_it_has_in_the_ledger(
    spark, odd_data, tmp_path
):
    ledger = run_reference_sql("ledger_upsert", odd_data)
    lines = read_table_rows(odd_data, "ledger_feed")
    strange = make_feed_line(
        -1, make_transaction("new", vendor_id="Newcomer", commodity="Mithril")
    )
    data_dir = write_tables(tmp_path, ledger=ledger, ledger_feed=[*lines, strange])
    found = by(streams.stream_suspicion_scoring(spark, data_dir), "line_id")
    unpriced = found.pop(-1)
    assert (unpriced["suspicion_index"], unpriced["suspicious_label"]) == (
        None,
        "Non-Suspicious",
    )

    scored = {
        row["transaction_id"]: row
        for row in run_reference_sql("score_ledger", data_dir)
    }
    merged = run_reference_sql("stream_ledger_upsert", odd_data)
    assert len(found) == sum(row["version_count"] for row in merged) > 0
    for row in merged:
        line, booked = found[row["source_line_id"]], scored[row["transaction_id"]]
        assert all(line[name] == booked[name] for name in line if name != "line_id")


def test_profiles_follow_each_entitys_own_clock(spark, tmp_path):
    inbox = FileStreamHarness(
        spark, tmp_path, "transfers", payments.structuring_profiles
    )

    def counts_after(*messages):
        return by(inbox.deliver(messages), "entity_id", "transaction_count")

    idle = make_transfer("i", entity_id="idle")
    assert counts_after(make_transfer("a", 0), make_transfer("b", 100), idle) == {
        "E1": 2,
        "idle": 1,
    }
    assert counts_after(make_transfer("c", 820)) == {"E1": 2, "idle": 1}
    assert counts_after(
        make_transfer("too old", 99), make_transfer("in time", 100)
    ) == {"E1": 3, "idle": 1}


def test_a_crash_between_two_outputs_doubles_neither(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise OSError("storage went away")

    inbox = FileStreamHarness(spark, tmp_path, "transfers", payments.daily_totals)
    late = make_transfer("late", posted_at=make_transfer("", 25)["posted_at"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "replace", crash)
        inbox.deliver(
            [make_transfer("a"), late, make_transfer("undated", made_at=None)]
        )
    inbox.run()
    (totals,) = rows(inbox.deliver([late, make_transfer("b")]))
    assert (totals["transfer_count"], totals["late_count"]) == (2, 1)
    set_aside = VersionedTable.open(spark, str(tmp_path / "set_aside"))
    assert by(set_aside.read(), "transfer_id").keys() == {"late", "undated"}


def test_a_very_old_message_opens_only_the_days_that_it_affects(
    spark, tmp_path, monkeypatch
):
    opened, read = set(), DayLog.read

    def recording(log, days):
        found = read(log, days)
        opened.update(os.path.dirname(path) for path in found.inputFiles())
        return found

    monkeypatch.setattr(DayLog, "read", recording)
    jobs = {
        payments.rapid_alerts: 1,
        payments.structuring_profiles: 0,
        payments.daily_totals: 1,
    }
    for job, days in jobs.items():
        (tmp_path / job.__name__).mkdir()
        inbox = FileStreamHarness(spark, tmp_path / job.__name__, "transfers", job)
        inbox.deliver([make_transfer(f"P{day}", 24 * day) for day in range(10)])
        opened.clear()
        inbox.deliver([make_transfer("mistyped", -24 * 365 * 100)])
        assert len(opened) == days


def test_a_waiting_shipment_escalates_and_is_resolved(spark, tmp_path):
    def alerts_after(number, dealt, shipped=None):
        event = {"shipment_id": number, "deal_at": BASE_TIMESTAMP + dt.timedelta(dealt)}
        found = inbox.deliver([event | {"shipped_at": shipped}]).filter(
            "shipment_id = 1"
        )
        return by(found, "risk_level", "resolved_at")

    inbox = FileStreamHarness(spark, tmp_path, "shipments", shipments.overdue_alerts)
    departure = BASE_TIMESTAMP + dt.timedelta(91)
    assert alerts_after(1, dealt=0) == {}
    assert alerts_after(2, dealt=61) == {"MEDIUM": None}
    inbox.forget_last_commit()
    inbox.run()
    assert alerts_after(1, dealt=0, shipped=departure) == {
        "MEDIUM": departure,
        "HIGH": departure,
    }
    assert alerts_after(3, dealt=900) == {"MEDIUM": departure, "HIGH": departure}


def inject_failure(patch, owner, name, call):
    """Make that call of a function fail, counting from 1."""
    calls = itertools.count(1)
    original = getattr(owner, name)

    def failing(*arguments, **options):
        if next(calls) == call:
            raise InterruptedError
        return original(*arguments, **options)

    patch.setattr(owner, name, failing)


def test_the_same_call_finishes_an_interrupted_backfill(
    spark, odd_data, tmp_path, monkeypatch
):
    run = partial(streams.stream_ledger_upsert, spark, odd_data, str(tmp_path))
    in_a_delivery = (storage, "rename")
    between = (StreamJob, "start")
    in_a_batch = (feed, "valid_lines")
    for place in (in_a_delivery, between, in_a_batch):
        with monkeypatch.context() as patch:
            inject_failure(patch, *place, call=2)
            with pytest.raises((InterruptedError, StreamingQueryException)):
                run()
    with pytest.raises(FileExistsError, match="unfinished backfill"):
        run(inbox=str(tmp_path / "inbox"))
    for _ in range(2):
        assert_same_rows(
            rows(run()), run_reference_sql("stream_ledger_upsert", odd_data)
        )

    quarantine = VersionedTable.open(spark, str(tmp_path / "quarantine"))
    lines = run_reference_sql("feed_lines", odd_data)
    assert quarantine.version == 2
    assert by(quarantine.read(), "line_id", "reason") == {
        line["line_id"]: line["reason"] for line in lines if line["reason"]
    }


def test_a_table_of_several_files_is_streamed_in_place(
    spark, odd_data, tmp_path, monkeypatch
):
    read_table(spark, odd_data, "ledger").repartition(5).write.parquet(
        f"{tmp_path}/ledger.parquet"
    )
    run = partial(
        streams.stream_vendor_velocity, spark, str(tmp_path), str(tmp_path / "out")
    )
    with session_settings(spark, {BATCH_BYTES_KEY: 1}):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_failure(patch, VersionedTable, "add", call=2)
            run()
        assert_same_rows(
            rows(run()), run_reference_sql("stream_vendor_velocity", odd_data)
        )
    assert VersionedTable.open(spark, str(tmp_path / "out" / "alerts")).version == 4
    assert not (tmp_path / "out" / "inbox").exists()


def test_a_backfill_delivers_only_the_columns_that_it_needs(spark, odd_data, tmp_path):
    streams.stream_rule_alerts(spark, odd_data, str(tmp_path))
    assert "payment_method" not in pq.read_table(tmp_path / "inbox").column_names
