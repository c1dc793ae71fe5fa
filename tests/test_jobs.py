"""Tests for the tables, exports and reports that jobs write on initial runs and reruns."""

import csv
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    by,
    make_transaction,
    make_feed_line,
    report,
    rows,
    run_reference_sql,
    read_table_rows,
    write_tables,
)
from tradeassay.operators.pricing import UnsolvableModelWarning
from tradeassay.plans import (
    compliance,
    dashboard,
    detectors,
    governance,
    ledger,
    market,
    nightly,
    payments,
    regression,
    scoring,
    shipments,
    trade,
)
from tradeassay.plans.outputs import Outputs
from tradeassay.plans.trade import FlowRequest


def exported(export_dir):
    """Read the rows of a CSV export without Spark."""
    records = []
    for part_file in Path(export_dir).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_ingest_counts_reconcile_with_feed(spark, odd_data, tmp_path):
    for _ in range(2):
        loaded = rows(ledger.ledger_ingest(spark, odd_data, str(tmp_path)))
        assert_same_rows(loaded, run_reference_sql("ledger_ingest", odd_data))
    counts = report(tmp_path, "ledger_ingest")
    input_count = len(read_table_rows(odd_data, "ledger_feed"))
    assert counts.pop("lines_read") == sum(counts.values()) == input_count
    assert counts["lines_loaded"] == len(loaded)
    assert (
        counts["lines_rejected"]
        == spark.read.parquet(str(tmp_path / "quarantine")).count()
    )


@pytest.mark.parametrize(
    "plan",
    [ledger.ledger_upsert, ledger.vendor_totals_refresh, trade.trade_flow_upsert],
)
def test_merge_jobs_are_idempotent(spark, odd_data, tmp_path, plan):
    plan(spark, odd_data, str(tmp_path))
    rerun_df = plan(spark, odd_data, str(tmp_path))
    assert_same_rows(rows(rerun_df), run_reference_sql(plan.__name__, odd_data))


def test_exported_ledger_can_be_read_as_input(spark, odd_data, tmp_path):
    ledger.ledger_csv_roundtrip(spark, odd_data, str(tmp_path))
    roundtrip_df = ledger.ledger_csv_roundtrip(spark, str(tmp_path / "exchange"))
    assert_same_rows(
        rows(roundtrip_df), run_reference_sql("ledger_csv_roundtrip", odd_data)
    )


def test_scoring_report_matches_summary_queries(spark, odd_data, tmp_path):
    scoring.score_ledger(spark, odd_data, str(tmp_path))
    metrics = report(tmp_path, "score_ledger")
    assert_same_rows(
        [metrics["summary"]], run_reference_sql("scoring_summary", odd_data)
    )
    assert_same_rows(
        [metrics["baseline_overlap"]], run_reference_sql("baseline_overlap", odd_data)
    )
    (profile,) = run_reference_sql("ledger_profile", odd_data)
    for name in ("txn_count", "vendor_count", "country_count"):
        assert metrics["ledger"][name] == profile[name]


def test_price_overflow_is_reported_without_producing_nan(spark, tmp_path):
    transactions = [
        make_transaction("A"),
        make_transaction("B", unit_price_usd=1e200),
        make_transaction("C", volume_mt=4.0),
    ]
    transactions += [
        make_transaction(f"T{n}", commodity="Tin", volume_mt=1.0 + n) for n in range(3)
    ]
    data_dir = write_tables(tmp_path, ledger=transactions)
    with pytest.warns(UnsolvableModelWarning, match="Copper"):
        scored = by(scoring.score_ledger(spark, data_dir, data_dir), "transaction_id")
    assert report(tmp_path, "score_ledger")["unsolvable_commodities"] == ["Copper"]
    assert [scored[txn_id]["mahalanobis_dist"] for txn_id in "ABC"] == [None] * 3
    assert all(value == value for row in scored.values() for value in row.values())
    assert scored["T0"]["suspicion_index"] is not None
    for plan in (detectors.price_anomalies, detectors.mahalanobis_outliers):
        with pytest.warns(UnsolvableModelWarning, match="Copper"):
            plan(spark, data_dir)


def test_star_schema_export_uses_saved_scores_without_ledger(spark, odd_data, tmp_path):
    scoring.score_ledger(spark, odd_data, str(tmp_path))
    fact_df = dashboard.star_schema_export(
        spark, str(tmp_path / "no tables"), str(tmp_path)
    )
    assert_same_rows(rows(fact_df), run_reference_sql("star_schema_export", odd_data))
    assert len(exported(tmp_path / "fact")) == fact_df.count()
    for name in ("dim_vendor", "dim_commodity", "dim_country"):
        actual, expected = exported(tmp_path / name), run_reference_sql(name, odd_data)
        key = next(iter(expected[0]))
        assert sorted(row[key] for row in actual) == sorted(
            row[key] for row in expected
        )
    metrics = report(tmp_path, "star_schema_export")
    assert_same_rows(
        [metrics["totals"]], run_reference_sql("dashboard_measures", odd_data)
    )
    assert_same_rows(
        metrics["top_countries"], run_reference_sql("top_country_share", odd_data)
    )


@pytest.fixture(scope="module")
def saved_scores(spark, odd_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scored")
    scoring.score_ledger(spark, odd_data, str(output_dir))
    return str(output_dir / scoring.SCORED_LEDGER)


@pytest.mark.parametrize(
    "plan",
    [
        scoring.scoring_summary,
        scoring.baseline_overlap,
        scoring.review_queue,
        scoring.vendor_case_file,
        dashboard.dim_vendor,
        dashboard.dashboard_measures,
        dashboard.dashboard_slices,
        dashboard.star_join_report,
    ],
)
def test_reports_use_saved_scores_without_ledger(
    spark, odd_data, saved_scores, tmp_path, plan
):
    other_tables = {
        name: read_table_rows(odd_data, name) for name in ("shipments", "transfers")
    }
    result_df = plan(
        spark, write_tables(tmp_path, **other_tables), scored_path=saved_scores
    )
    assert_same_rows(rows(result_df), run_reference_sql(plan.__name__, odd_data))


def test_compliance_run_is_idempotent_and_queryable(spark, odd_data, tmp_path):
    first, second = (
        compliance.compliance_reports_run(spark, odd_data, str(tmp_path)).first()
        for _ in range(2)
    )
    assert first == second
    assert (
        spark.sql("SELECT count(*) FROM compliance_flags").first()[0]
        == first.rows_loaded
    )
    assert (
        spark.read.parquet(str(tmp_path / "quarantine")).count() == first.rows_rejected
    )
    for name in (
        "sanction_report",
        "structuring_report",
        "price_report",
        "velocity_report",
    ):
        assert len(exported(tmp_path / name)) == first[f"{name}_rows"]


def expected_control_totals(data_dir, temp_dir):
    merged_dir = write_tables(
        temp_dir, ledger=run_reference_sql("ledger_upsert", data_dir)
    )
    fact_rows = run_reference_sql("star_schema_export", merged_dir)
    vendor_rows = run_reference_sql("dim_vendor", merged_dir)
    suspicious_count = sum(row["suspicious_flag"] for row in fact_rows)
    outputs = {
        "merged_ledger": (fact_rows, None),
        "scored_ledger": (fact_rows, suspicious_count),
        "fact": (fact_rows, suspicious_count),
        "dim_vendor": (
            [{"total_value_usd": row["total_txn_volume_usd"]} for row in vendor_rows],
            sum(row["high_risk_txn_count"] for row in vendor_rows),
        ),
        "dim_commodity": (run_reference_sql("dim_commodity", merged_dir), None),
        "dim_country": (run_reference_sql("dim_country", merged_dir), None),
    }
    return [
        {
            "output_name": name,
            "row_count": len(output_rows),
            "total_value_usd": sum(
                row["total_value_usd"] or 0.0 for row in output_rows
            ),
            "suspicious_count": count,
        }
        for name, (output_rows, count) in outputs.items()
    ]


def test_resumed_nightly_run_matches_control_totals(spark, any_data, tmp_path):
    actual = rows(nightly.nightly_run_resume(spark, any_data))
    assert_same_rows(actual, expected_control_totals(any_data, tmp_path))


def test_nightly_run_writes_merged_ledger_once(spark, tmp_path):
    lines = [
        make_feed_line(1, make_transaction("B", volume_mt=4.0)),
        make_feed_line(2, make_transaction("C")),
    ]
    data_dir = write_tables(
        tmp_path,
        ledger=[make_transaction("A"), make_transaction("B")],
        ledger_feed=lines,
    )
    nightly.NightlyRun(spark, data_dir, str(tmp_path / "night")).run(stop_after="merge")
    (output_path,) = (tmp_path / "night" / "merged_ledger" / "data").iterdir()
    change_kinds = by(
        spark.read.parquet(str(output_path)), "transaction_id", "change_kind"
    )
    assert change_kinds == {"A": "unchanged", "B": "updated", "C": "inserted"}


def test_nightly_run_retries_only_the_failed_export(
    spark, odd_data, tmp_path, monkeypatch
):
    write_csv = Outputs.csv

    def fail_on_vendor_export(writer, name, df):
        result = write_csv(writer, name, df.limit(1))
        if name == "dim_vendor":
            raise OSError("storage went away")
        return result

    nightly_run = nightly.NightlyRun(spark, odd_data, str(tmp_path / "night"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(Outputs, "csv", fail_on_vendor_export)
        nightly_run.run()
    assert nightly_run.run() == ["export"]
    assert nightly_run.run() == []
    expected = expected_control_totals(odd_data, tmp_path / "merged")
    assert_same_rows(rows(nightly_run.control_totals()), expected)


def test_price_export_is_partitioned_by_commodity(spark, odd_data, tmp_path):
    market.price_history_export(spark, odd_data, str(tmp_path))
    bars = run_reference_sql("price_history_export", odd_data)
    copper_dates = sorted(
        str(row["bar_date"]) for row in bars if row["commodity"] == "Copper"
    )
    exported_rows = exported(tmp_path / "prices/commodity=Copper")
    assert sorted(row["bar_date"] for row in exported_rows) == copper_dates
    metrics = report(tmp_path, "price_history_export")
    (copper_summary,) = (
        row for row in metrics["exported"] if row["commodity"] == "Copper"
    )
    assert (copper_summary["bar_count"], copper_summary["last_date"]) == (
        len(copper_dates),
        copper_dates[-1],
    )
    assert metrics["without_ticker"] == ["Flat"]


def test_trade_extract_filters_by_product_code_and_partner(
    spark, sample_data, tmp_path
):
    requests = (FlowRequest("156", "M", partner="CHL"), FlowRequest("Atlantis", "X"))
    records_df = trade.trade_flow_extract(
        spark, sample_data, str(tmp_path), commodity="7403", requests=requests
    )
    filter_columns = (
        "reporter_code",
        "partner_code",
        "flow_code",
        "cmd_code",
        "ref_period",
    )
    expected = {
        row["record_id"]: row["value_usd"]
        for row in run_reference_sql("current_flows", sample_data)
        if [row[name] for name in filter_columns] == ["156", "152", "M", "7403", "2023"]
    }
    assert by(records_df, "record_id", "value_usd") == expected
    assert len(exported(tmp_path / "7403_2023_156_imports_CHL")) == len(expected) > 0
    assert not (tmp_path / "7403_2023_Atlantis_exports").exists()
    metrics = report(tmp_path, "trade_flow_extract")["156_imports_CHL"]
    assert metrics["total_value_usd"] == pytest.approx(
        sum(filter(None, expected.values()))
    )


@pytest.mark.parametrize(
    ("plan", "name"),
    [
        (trade.trade_flow_extract, "CHN_imports"),
        (market.market_data_report, "trade_records"),
    ],
)
def test_rerun_with_empty_input_removes_stale_rows(
    spark, odd_data, empty_data, tmp_path, plan, name
):
    plan(spark, odd_data, str(tmp_path))
    plan(spark, odd_data, str(tmp_path), year=1999)
    assert exported(tmp_path / f"Copper_2023_{name}")
    plan(spark, empty_data, str(tmp_path))
    assert exported(tmp_path / f"Copper_2023_{name}") == []


def test_market_report_handles_unknown_commodity(spark, odd_data, tmp_path):
    result_df = market.market_data_report(
        spark, odd_data, str(tmp_path), commodity="Mithril"
    )
    assert result_df.collect() == [("Mithril", None, 0, *[None] * 6, 0, 0.0, 0)]
    assert len(exported(tmp_path / "report")) == 1
    assert not (tmp_path / "Mithril_2023_trade_records").exists()


@pytest.mark.parametrize(
    ("plan", "exports"),
    [
        (shipments.shipment_delay_risk, {"delay_assessment": "shipment_delay_risk"}),
        (
            market.market_data_report,
            {"Copper_2023_trade_records": "trade_flow_extract"},
        ),
        (
            payments.smurfing_screen,
            {
                "screened_transfers": "smurfing_screen",
                "structuring_profiles": "structuring_profile",
            },
        ),
        (
            governance.governance_risk_scores,
            {
                "indicator_panel": "indicator_panel_wide",
                "risk_scores": "governance_risk_scores",
            },
        ),
    ],
)
def test_exports_contain_all_rows_and_columns(spark, odd_data, tmp_path, plan, exports):
    for _ in range(2):
        plan(spark, odd_data, str(tmp_path))
    for export_name, query_name in exports.items():
        actual = exported(tmp_path / export_name)
        expected = run_reference_sql(query_name, odd_data)
        assert len(actual) == len(expected)
        assert actual[0].keys() >= expected[0].keys()


def test_benford_smurfing_and_regression_reports_match_results(
    spark, small_data, tmp_path
):
    benford_rows = rows(detectors.benford_vendor_test(spark, small_data, str(tmp_path)))
    assert report(tmp_path, "benford_vendor_test") == {
        "vendors_tested": sum(row["n_digits"] >= 20 for row in benford_rows),
        "vendors_flagged": sum(row["benford_anomaly"] for row in benford_rows),
    }
    screened = rows(payments.smurfing_screen(spark, small_data, str(tmp_path)))
    flagged_count = report(tmp_path, "smurfing_screen")["flagged_transfers"]
    assert flagged_count == sum(row["smurfing_flag"] for row in screened)

    regression.price_regression_compare(spark, small_data, str(tmp_path))
    equation = regression.price_regression_normal(spark, small_data).first().equation
    assert list(report(tmp_path, "price_regression_compare").values()) == [equation] * 2
    assert len(exported(tmp_path / "descent_costs")) == 1_000
