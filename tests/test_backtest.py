"""Backtest scores computed from running totals match refitting the detectors on prior months."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, trunc

from tests.support import assert_same_rows, report, rows
from tradeassay.operators import scoring
from tradeassay.plans.scoring import suspicion_backtest
from tradeassay.sources.files import read_table


@pytest.mark.parametrize(
    ("tables", "months"),
    [("odd_data", ["2023-02", "2023-04"]), ("sample_data", ["2023-11"])],
)
def test_monthly_scores_match_refit_on_prior_months(
    spark, request, tmp_path, tables, months
):
    data_dir = request.getfixturevalue(tables)
    actual = suspicion_backtest(spark, data_dir, str(tmp_path))
    ledger = read_table(spark, data_dir, "ledger")
    ledger = ledger.withColumn("txn_month", trunc("txn_date", "month"))
    for month in (dt.date.fromisoformat(f"{year_month}-01") for year_month in months):
        detectors = scoring.fit_detectors(ledger.filter(col("txn_date") < month))
        expected = scoring.with_suspicion_index(detectors.apply(ledger)).select(
            actual.columns
        )
        in_month = col("txn_month") == month
        assert_same_rows(
            rows(actual.filter(in_month)), rows(expected.filter(in_month)), 1e-6
        )
    monthly_counts = report(tmp_path, "suspicion_backtest")["months"]
    dated_row_count = ledger.filter("txn_date IS NOT NULL").count()
    assert (
        sum(month["scored"] + month["unscored"] for month in monthly_counts)
        == dated_row_count
    )


def test_empty_ledger_returns_no_rows(spark, empty_data):
    assert rows(suspicion_backtest(spark, empty_data)) == []
