"""Tests that the approximate plans stay within their documented error bounds."""

from collections import defaultdict

import numpy as np

from tests.support import by, rows, run_reference_sql, read_table_rows
from tradeassay.operators.baseline import FIXED_RULES
from tradeassay.operators.distribution import AMOUNT_QUANTILES, estimate_active_vendors
from tradeassay.plans import ledger, scoring
from tradeassay.scaling.quantiles import estimated_quantiles


def assert_within_rank_error(estimate, amounts, quantile):
    amounts = np.array(amounts)
    assert amounts.min() <= estimate <= amounts.max()
    assert (amounts < estimate).sum() <= (quantile + 0.001) * len(amounts) + 1
    assert (amounts <= estimate).sum() >= (quantile - 0.001) * len(amounts) - 1


def test_monthly_quantiles(spark, any_data):
    groups = defaultdict(list)
    for row in read_table_rows(any_data, "ledger"):
        if row["total_value_usd"] is not None:
            for month in {None, row["txn_date"] and row["txn_date"].replace(day=1)}:
                groups[month].append(row["total_value_usd"])
    actual = by(ledger.approx_value_quantiles(spark, any_data), "txn_month")
    assert actual.keys() == groups.keys()
    for month, amounts in groups.items():
        assert actual[month]["scope"] == ("month" if month else "all")
        assert actual[month]["amount_count"] == len(amounts)
        for name, quantile in AMOUNT_QUANTILES.items():
            assert_within_rank_error(actual[month][name], amounts, quantile)


def test_quantiles_of_large_dataset(spark):
    values_df = spark.range(400_000, numPartitions=40).selectExpr(
        "cast(id AS double) AS x"
    )
    estimates = estimated_quantiles(values_df, "x", AMOUNT_QUANTILES).first()
    for name, quantile in AMOUNT_QUANTILES.items():
        assert_within_rank_error(estimates[name], range(400_000), quantile)


def test_quantiles_of_tightly_clustered_values(spark, as_if_huge):
    values_df = spark.range(20_000).selectExpr("9900 + id / 1e6 AS x")
    estimates = estimated_quantiles(values_df, "x", AMOUNT_QUANTILES).first()
    for name, quantile in AMOUNT_QUANTILES.items():
        assert_within_rank_error(
            estimates[name], 9_900 + np.arange(20_000) / 1e6, quantile
        )


def test_distinct_vendors(spark, any_data):
    groups = defaultdict(list)
    for row in read_table_rows(any_data, "ledger"):
        vendor = row["vendor_id"]
        country = row["vendor_country"]
        txn_date = row["txn_date"]
        if None not in (vendor, country, txn_date):
            groups["country_month", country, txn_date.replace(day=1)].append(vendor)
            groups["country", country, None].append(vendor)
            groups["all", None, None].append(vendor)
    actual = [
        tuple(row.values())
        for row in rows(ledger.approx_distinct_vendors(spark, any_data))
    ]
    assert len(actual) == len(groups)
    for *key, txn_count, estimate in actual:
        vendors = groups[tuple(key)]
        assert txn_count == len(vendors)
        assert abs(estimate - len(set(vendors))) <= max(3, 0.05 * len(set(vendors)))


def test_distinct_vendors_above_sketch_capacity(spark):
    txns_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS vendor_id",
        "string(id % 3) AS vendor_country",
        "DATE '2023-03-01' AS txn_date",
    )
    for row in rows(estimate_active_vendors(txns_df)):
        assert 95_000 <= row["vendor_estimate"] <= 105_000


def test_approx_baseline_is_exact_given_estimated_thresholds(spark, any_data):
    txns = read_table_rows(any_data, "ledger")
    actual = by(scoring.approx_rule_baseline(spark, any_data), "transaction_id")
    ((small_limit, high_limit),) = {
        (row["small_limit"], row["high_limit"]) for row in actual.values()
    }
    txns_with_amount = [row for row in txns if row["total_value_usd"] is not None]
    assert_within_rank_error(
        small_limit, [row["total_value_usd"] for row in txns_with_amount], 0.25
    )
    assert_within_rank_error(
        high_limit, [row["total_value_usd"] for row in txns_with_amount], 0.99
    )

    small_ids_by_vendor = defaultdict(set)
    for row in txns_with_amount:
        if row["total_value_usd"] <= small_limit and row["vendor_id"] is not None:
            small_ids_by_vendor[row["vendor_id"]].add(row["transaction_id"])
    smurfing_ids = set().union(
        *(ids for ids in small_ids_by_vendor.values() if len(ids) >= 4)
    )
    high_value_ids = {
        row["transaction_id"]
        for row in txns_with_amount
        if row["total_value_usd"] > high_limit
    }
    assert len(actual) == len(txns)
    for reference in run_reference_sql("rule_baseline_labels", any_data):
        txn_id = reference["transaction_id"]
        points = [
            sum(reference[rule] for rule in FIXED_RULES),
            int(txn_id in high_value_ids),
            int(txn_id in smurfing_ids),
        ]
        label = "Suspicious" if sum(points) >= 2 else "Non-Suspicious"
        assert list(actual[txn_id].values())[3:] == [*points, sum(points), label]


def test_empty_ledger_still_returns_grand_total_row(spark, empty_data):
    assert ledger.approx_value_quantiles(spark, empty_data).collect() == [
        ("all", None, 0, None, None, None)
    ]
    vendors_df = ledger.approx_distinct_vendors(spark, empty_data)
    assert vendors_df.collect() == [("all", None, None, 0, 0)]
    assert rows(scoring.approx_rule_baseline(spark, empty_data)) == []
