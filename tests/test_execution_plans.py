"""Tests for physical plan properties that query results alone cannot verify."""

import re

import pytest

from tradeassay.operators.scoring import vendor_results
from tradeassay.plans.catalog import discover_plans
from tradeassay.sources.files import read_table

PLANS = discover_plans()
# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8_000


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "jurisdiction_screen",
        "compliance_flag_view",
        "price_anomalies",
        "mahalanobis_outliers",
        "invoice_vs_market",
        "approx_rule_baseline",
        "feature_zscores",
        "stratified_split",
        "one_hot_features",
        "fraud_logistic",
    ],
)
def test_plans_avoid_shuffles_and_python_udfs(spark, small_data, name):
    plan = physical_plan(PLANS[name](spark, small_data))
    assert not re.search(r"\bExchange|Python|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "name", ["rapid_succession", "trailing_day_count", "structuring_history"]
)
def test_time_window_plans_use_single_shuffle(spark, small_data, name):
    assert physical_plan(PLANS[name](spark, small_data)).count("Exchange") == 1


@pytest.mark.parametrize("name", ["review_queue", "top_trade_partners"])
def test_top_n_plans_apply_limit_before_shuffle(spark, small_data, name):
    assert re.search(
        r"WindowGroupLimit.*Partial", physical_plan(PLANS[name](spark, small_data))
    )


def test_star_schema_export_returns_materialized_scores(spark, small_data):
    assert "Join" not in physical_plan(PLANS["star_schema_export"](spark, small_data))


def test_vendor_detectors_share_one_scan(spark, small_data):
    plan = physical_plan(vendor_results(read_table(spark, small_data, "ledger")))
    assert (plan.count("FileScan"), plan.count("Join")) == (1, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data, capsys):
    PLANS["structuring_report"](spark, small_data).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(total_value_usd,8000.0)" in plan
    assert "transaction_id" not in plan


@pytest.mark.parametrize(
    "name", ["scoring_summary", "fusion_tuning_grid", "review_queue"]
)
def test_codegen_methods_stay_under_jit_size_limit(spark, small_data, capsys, name):
    result_df = PLANS[name](spark, small_data)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
