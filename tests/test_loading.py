"""Tests for ingestion: feed validation, ledger and trade record upserts, and incremental totals."""

import datetime as dt

import pytest

from tests.support import (
    BASE_DATE,
    BASE_TIMESTAMP,
    by,
    make_transaction,
    make_feed_line,
    frame,
    rows,
    write_tables,
)
from tradeassay.operators import feed, quality, trade_flows
from tradeassay.plans.ledger import ledger_upsert
from tradeassay.stores.audit_trail import AuditTrail
from tradeassay.stores.merged_ledger import MergedLedger
from tradeassay.stores.trade_records import TradeRecords
from tradeassay.stores.vendor_totals import VendorTotals
from tradeassay.stores.versioned import VersionedTable


def validate_feed_lines(spark, *lines):
    return feed.classify_lines(frame(spark, "ledger_feed", lines))


def test_feed_validation_reports_first_matching_reason(spark):
    # The malformed lines are synthetic test data.
    cases = [
        (make_transaction("A"), ("valid", None, None)),
        (
            make_transaction("A", vendor_country='" Korea, ""South"" "'),
            ("valid", None, None),
        ),
        ("transaction_id,txn_date", ("skipped", None, None)),
        ("  ", ("skipped", None, None)),
        (None, ("skipped", None, None)),
        (make_transaction("A", commodity="Cop,per"), ("rejected", "malformed", None)),
        (make_transaction("", commodity='Cop"per'), ("rejected", "malformed", None)),
        (
            make_transaction("A", txn_date="x", commodity='" "'),
            ("rejected", "missing_value", "commodity"),
        ),
        (
            make_transaction("A", txn_date="2023-02-29", volume_mt="x"),
            ("rejected", "bad_date", "txn_date"),
        ),
        (
            make_transaction("A", volume_mt="3 t", total_value_usd="NaN"),
            ("rejected", "bad_number", "volume_mt"),
        ),
    ]
    lines = by(
        validate_feed_lines(
            spark, *(make_feed_line(n, line) for n, (line, _) in enumerate(cases))
        ),
        "line_id",
    )
    for line_id, (_, expected) in enumerate(cases):
        assert (
            tuple(lines[line_id][name] for name in ("status", "reason", "bad_column"))
            == expected
        )
    assert lines[1]["vendor_country"] == 'Korea, "South"'


def test_deduplication_keeps_latest_valid_line(spark):
    lines_df = validate_feed_lines(
        spark,
        make_feed_line(1, make_transaction("A", volume_mt=1), day=1),
        make_feed_line(2, make_transaction("A", volume_mt=2), day=1),
        make_feed_line(3, make_transaction("A", volume_mt=3), day=0),
        make_feed_line(4, make_transaction("A", volume_mt="four"), day=2),
    )
    assert by(feed.current_deals(lines_df), "transaction_id", "volume_mt") == {"A": 2.0}
    assert by(feed.get_superseded_lines(lines_df), "line_id").keys() == {1, 3}


def test_change_kind_is_relative_to_initial_load(spark, tmp_path):
    target = MergedLedger(spark, str(tmp_path))
    target.load(
        frame(
            spark,
            "ledger",
            [
                make_transaction("A", is_fraud_ground_truth=1),
                make_transaction("B"),
                make_transaction("C"),
            ],
        )
    )
    first_batch_df = frame(
        spark,
        "ledger",
        [
            make_transaction("A", volume_mt=9.0),
            make_transaction("B"),
            make_transaction("N"),
        ],
    )
    for _ in range(2):
        target.merge(first_batch_df.drop("is_fraud_ground_truth"))
        change_kinds = by(target.read(), "transaction_id", "change_kind")
        assert change_kinds == {
            "A": "updated",
            "B": "unchanged",
            "C": "unchanged",
            "N": "inserted",
        }
    assert rows(target.table.read_changes(after=1)) == []

    second_batch_df = frame(
        spark, "ledger", [make_transaction("A"), make_transaction("N", volume_mt=5.0)]
    )
    target.merge(second_batch_df.drop("is_fraud_ground_truth"))
    stored = by(target.read(), "transaction_id")
    assert stored["A"] == make_transaction(
        "A", is_fraud_ground_truth=1, change_kind="unchanged"
    )
    unlabelled = make_transaction("N", volume_mt=5.0, is_fraud_ground_truth=None)
    assert stored["N"] == unlabelled | {"change_kind": "inserted"}


def test_upserts_accumulate_and_failed_run_preserves_data(spark, tmp_path, monkeypatch):
    def run_upsert(batch_name, *transactions, **options):
        lines = [
            make_feed_line(line_id, txn) for line_id, txn in enumerate(transactions)
        ]
        data_dir = write_tables(
            tmp_path / batch_name,
            ledger=[make_transaction("A"), make_transaction("B")],
            ledger_feed=lines,
        )
        merged_df = ledger_upsert(spark, data_dir, str(tmp_path), **options)
        return by(merged_df, "transaction_id", "change_kind")

    def raise_storage_error(*_):
        raise OSError("storage went away")

    first_result = run_upsert(
        "first", make_transaction("A", volume_mt=9.0), make_transaction("N1")
    )
    assert first_result == {"A": "updated", "B": "unchanged", "N1": "inserted"}
    table = VersionedTable.open(spark, str(tmp_path / "merged_ledger"))
    for reload in (False, True):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
            patch.setattr(feed, "current_deals", raise_storage_error)
            run_upsert("failing", make_transaction("N2"), reload=reload)
        assert by(table.read(), "transaction_id", "change_kind") == first_result

    assert run_upsert("second", make_transaction("N2")) == first_result | {
        "N2": "inserted"
    }
    assert (table.version, list(by(table.read_changes(after=1), "transaction_id"))) == (
        2,
        ["N2"],
    )
    reload_result = run_upsert(
        "third", make_transaction("B", volume_mt=1.0), reload=True
    )
    assert (table.version, reload_result) == (3, {"A": "unchanged", "B": "updated"})


def test_late_arriving_update_turns_duplicate_into_new_version(spark, tmp_path):
    audit_trail = AuditTrail(spark, str(tmp_path))
    audit_trail.open(frame(spark, "ledger", [make_transaction("A")]))
    duplicate_line = make_feed_line(1, make_transaction("A"), day=2)
    late_line = make_feed_line(2, make_transaction("A", volume_mt=4.0))
    for line in (duplicate_line, late_line, late_line):
        audit_trail.apply(feed.valid_lines(validate_feed_lines(spark, line)))
    history_df = audit_trail.read().select(
        "version_no", "source_line_id", "valid_to", "changed_columns"
    )
    assert sorted(map(tuple, history_df.collect())) == [
        (1, None, BASE_TIMESTAMP, []),
        (2, 2, duplicate_line["received_at"], ["volume_mt"]),
        (3, 1, None, ["volume_mt"]),
    ]
    assert audit_trail.table.version == 2


@pytest.fixture
def totals(spark, tmp_path):
    ledger = [
        make_transaction("A", total_value_usd=0.1),
        make_transaction(
            "B", txn_date=BASE_DATE + dt.timedelta(9), total_value_usd=1e15
        ),
        make_transaction("C", vendor_id="V2"),
    ]
    store = VendorTotals(spark, str(tmp_path))
    store.open(frame(spark, "ledger", ledger))
    return store


def make_vendor_updates(spark, vendor_id, day):
    lines = (
        make_feed_line(ord(txn_id), make_transaction(txn_id, vendor_id=vendor_id), day)
        for txn_id in "BC"
    )
    return feed.valid_lines(validate_feed_lines(spark, *lines))


def test_correction_retracts_previous_contribution_exactly(spark, totals):
    totals.apply(make_vendor_updates(spark, "V3", day=1))
    vendors = by(totals.read(), "vendor_id")
    assert vendors.keys() == {"V1", "V3"}
    assert list(vendors["V1"].values()) == ["V1", 1, 0.1, 3.0, BASE_DATE, BASE_DATE]


def test_extreme_amount_does_not_fail_or_corrupt_totals(spark, totals):
    for day, amount in enumerate([1e300, 0.2]):
        line = make_feed_line(day, make_transaction("B", total_value_usd=amount), day)
        totals.apply(feed.valid_lines(validate_feed_lines(spark, line)))
        assert (
            by(totals.read(), "vendor_id", "total_value_usd")["V1"] == [1e300, 0.3][day]
        )


def test_duplicate_and_stale_batches_do_not_change_totals(spark, totals):
    totals.apply(make_vendor_updates(spark, "V3", day=5))
    expected = by(totals.read(), "vendor_id")
    totals.apply(make_vendor_updates(spark, "V3", day=5))
    totals.apply(make_vendor_updates(spark, "V4", day=1))
    assert by(totals.read(), "vendor_id") == expected


def test_totals_recover_from_failure_after_journal_write(spark, totals, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(totals.totals, "replace", raise_interrupted)
        totals.apply(make_vendor_updates(spark, "V3", day=1))
    totals.apply(make_vendor_updates(spark, "V3", day=1))
    assert by(totals.read(), "vendor_id", "txn_count") == {"V1": 1, "V3": 2}


def test_stale_fetch_does_not_overwrite_newer_records(spark, tmp_path):
    def make_batch(day, value, *record_ids):
        fetched_at = BASE_TIMESTAMP + dt.timedelta(day)
        records = [
            {"record_id": i, "fetched_at": fetched_at, "primary_value": value}
            for i in record_ids
        ]
        return frame(spark, "trade_flows", records)

    table = TradeRecords(spark, str(tmp_path))
    for batch_df in (
        make_batch(5, "n/a", 1),
        make_batch(1, "10", 1, 2),
        make_batch(3, "30", 1, 2),
        make_batch(1, "10", 1, 2),
    ):
        table.merge(batch_df)
    assert by(table.read(), "record_id", "value_usd") == {1: None, 2: 30.0}


def test_invalid_responses_get_rejection_reason(spark):
    # The malformed responses are synthetic test data.
    expected_reasons = {
        '{"data": []}': None,
        ' {"data": [{"netWgt": {"kg": 1}}]}\n': None,
        None: "empty_answer",
        '{"data": [{}]': "broken_json",
        '{"data": [{}]} and more': "broken_json",
        '{"data":[{"netWgt":1}]},"x":1': "broken_json",
        '{"data":[{"netWgt":1}]},"complete":true}junk': "broken_json",
        '{"data":[{"netWgt":1}]}]junk': "broken_json",
        "{'data': [{}]}": "broken_json",
        '{"error": "slow down"}': "no_record_list",
        '{"Data": [{}]}': "no_record_list",
        '{"data": [{}, 2]}': "no_record_list",
    }
    responses_df = frame(
        spark, "flow_responses", [{"payload": payload} for payload in expected_reasons]
    )
    assert (
        by(
            trade_flows.parse_responses(responses_df).drop("records"),
            "payload",
            "reason",
        )
        == expected_reasons
    )


def test_missing_required_values_and_duplicate_ids_are_violations(spark):
    ledger = [
        make_transaction("A", vendor_id=""),
        make_transaction("B", commodity=None),
        make_transaction("C"),
        make_transaction("C"),
    ]
    validated = rows(
        quality.with_violation(frame(spark, "ledger", ledger)).orderBy("transaction_id")
    )
    duplicate_error = "duplicate transaction_id"
    assert [row["violation"] for row in validated] == [
        None,
        "missing commodity",
        duplicate_error,
        duplicate_error,
    ]
