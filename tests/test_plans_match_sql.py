"""Check that every plan with a reference SQL query returns the same rows as that query."""

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    BASE_TIMESTAMP,
    assert_same_rows,
    make_transaction,
    make_feed_line,
    rows,
    run_reference_sql,
    make_transfer,
    write_tables,
)
from tradeassay.plans import sql
from tradeassay.plans.catalog import discover_plans

PLANS = discover_plans()
PLANS_WITH_SQL = [name for name in sql.names() if name in PLANS]
# Plans with a separate code path for hot keys or for lookups too large to broadcast.
SCALE_DEPENDENT = [
    "score_ledger",
    "rule_baseline_labels",
    "dashboard_slices",
    "star_join_report",
    "ledger_feed_rejects",
    "ledger_upsert",
    "ledger_audit_trail",
    "double_booked_deals",
    "vendor_totals_refresh",
    "low_value_share",
    "value_quantiles",
    "one_hot_features",
    "invoice_vs_market",
    "rapid_succession",
    "trailing_day_count",
    "structuring_profile",
    "structuring_history",
    "phantom_shipments",
    "trade_flow_upsert",
    "stream_ledger_upsert",
    "stream_rapid_succession",
]


def assert_plan_matches_sql(spark, plan_name, data_dir):
    expected = run_reference_sql(plan_name, data_dir)
    assert_same_rows(rows(PLANS[plan_name](spark, data_dir)), expected)
    return expected


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(spark, sample_data, name):
    assert assert_plan_matches_sql(spark, name, sample_data)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases(spark, odd_data, name):
    assert assert_plan_matches_sql(spark, name, odd_data)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_plan_matches_sql(spark, name, empty_data)


@pytest.mark.parametrize("name", SCALE_DEPENDENT)
def test_plan_matches_sql_with_hot_keys_and_no_broadcasts(
    spark, as_if_huge, tmp_path, name
):
    assert assert_plan_matches_sql(
        spark, name, write_tables(tmp_path, **generate_edge_case_tables(seed=2))
    )


@pytest.mark.parametrize(
    "name",
    ["vendor_totals_refresh", "stream_rapid_succession", "stream_structuring_profile"],
)
def test_plan_matches_sql_with_mistyped_years(spark, tmp_path, name):
    timestamps = [BASE_TIMESTAMP.replace(year=year) for year in (23, 23, 2023, 9023)]
    data_dir = write_tables(
        tmp_path,
        transfers=[
            make_transfer(f"P{n}", made_at=timestamp)
            for n, timestamp in enumerate(timestamps)
        ],
        ledger_feed=[
            make_feed_line(0, make_transaction("A")) | {"received_at": timestamps[0]}
        ],
    )
    assert assert_plan_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "sanction_exposure_report",
        "structuring_report",
        "price_deviation_report",
        "velocity_spike_report",
        "same_day_spike_report",
    ],
)
def test_report_row_order_matches_sql(spark, sample_data, name):
    pairs = zip(
        rows(PLANS[name](spark, sample_data)),
        run_reference_sql(name, sample_data),
        strict=True,
    )
    for actual, expected in pairs:
        assert_same_rows([actual], [expected])
