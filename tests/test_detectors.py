"""Boundary tests for the detectors and score fusion, with hand-calculated expected values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log1p, stddev_pop

from tests.support import BASE_DATE, by, make_transaction, frame, rows
from tradeassay.config import DetectorConfig, ScreeningConfig, DetectorWeights
from tradeassay.operators import baseline, benford, scoring, star, vendor_activity
from tradeassay.sources.files import read_table


def make_ledger(spark, **txns_by_vendor):
    """Build a ledger DataFrame from each vendor's list of (day offset, amount) pairs."""
    txns = [
        make_transaction(
            f"{vendor}-{i}",
            vendor_id=vendor,
            txn_date=None if day is None else BASE_DATE + dt.timedelta(day),
            total_value_usd=amount,
        )
        for vendor, vendor_txns in txns_by_vendor.items()
        for i, (day, amount) in enumerate(vendor_txns)
    ]
    return frame(spark, "ledger", txns)


def transactions_on_days(*days):
    return [(day, 100.0) for day in days]


def test_benford_requires_twenty_positive_amounts(spark):
    leading_nines = [(0, 9_000.0)]
    ineligible_txns = [(0, 0.0), (0, -9.0), (0, None)]
    ledger_df = make_ledger(
        spark, short=leading_nines * 19 + ineligible_txns, tested=leading_nines * 20
    )
    results = by(benford.run_vendor_benford_tests(ledger_df), "vendor_id")
    assert list(results["short"].values()) == ["short", 19, 0.0, 1.0, 0]
    assert results["tested"]["benford_chisq"] == pytest.approx(20 / 0.04575749056 - 20)
    assert results["tested"]["benford_anomaly"] == 1


def test_burst_window_spans_eight_dates_and_ties_resolve_to_earliest(spark):
    ledger_df = make_ledger(
        spark,
        tied=transactions_on_days(0, 7, 15, 22, None),
        undated=transactions_on_days(None),
    )
    assert [
        list(row.values()) for row in rows(vendor_activity.find_burst_peaks(ledger_df))
    ] == [["tied", 4, 2, BASE_DATE]]


def test_velocity_scores_at_thresholds(spark):
    ledger_df = make_ledger(
        spark,
        too_few=transactions_on_days(0, 0, None),
        on_the_limit=transactions_on_days(0, 0, *range(0, 140, 10)),
        twenty=transactions_on_days(*range(20)),
        busy=transactions_on_days(*range(21)),
        steady=transactions_on_days(*range(0, 63, 3)),
    )
    scores = by(vendor_activity.compute_velocity_scores(ledger_df), "vendor_id")
    actual = {
        vendor: (row["velocity_score"], row["velocity_anomaly"])
        for vendor, row in scores.items()
    }
    assert actual == {
        "too_few": (0.0, 0),
        "on_the_limit": (0.4, 0),
        "twenty": (0.0, 0),
        "busy": (0.5, 1),
        "steady": (0.0, 0),
    }


def test_smurf_score_at_threshold_is_not_anomalous(spark):
    ledger_df = make_ledger(
        spark,
        half=transactions_on_days(0, 1, 2),
        blatant=[(0, 9_900.0)] * 5,
        refunds=[(0, -22_000.0)] * 2,
    )
    scores = by(vendor_activity.compute_smurf_scores(ledger_df), "vendor_id")
    assert list(scores["half"].values())[1:] == pytest.approx([1, 1 / 3, 0, 0.5, 0])
    assert list(scores["blatant"].values())[1:] == pytest.approx([1, 1, 1, 1, 1])
    assert list(scores["refunds"].values())[1:] == [0, 0, 0, 0, 0]


def test_residuals_and_distances_match_theoretical_moments(spark, small_data):
    scored_df = scoring.score(read_table(spark, small_data, "ledger")).filter(
        "commodity = 'Copper'"
    )
    residual_cross_moment, zscore_stddev, squared_distance_sum, distance_count = (
        scored_df.agg(
            avg(col("price_residual") * log1p("volume_mt")),
            stddev_pop("price_zscore"),
            F.sum(F.pow("mahalanobis_dist", 2)),
            count("mahalanobis_dist"),
        ).first()
    )
    assert [residual_cross_moment, zscore_stddev] == pytest.approx([0, 1], abs=1e-8)
    assert squared_distance_sum == pytest.approx(3 * (distance_count - 1), rel=1e-3)


def test_weights_threshold_and_risk_table_are_configurable(spark):
    countries = {"on": "Atlantis", "under": "Japan", "nowhere": None}
    ledger_df = frame(
        spark,
        "ledger",
        [
            make_transaction(txn_id, vendor_country=country)
            for txn_id, country in countries.items()
        ],
    )
    detectors = DetectorConfig(
        ScreeningConfig(risk={"Atlantis": 0.4, "Japan": 0.3999}, unknown_risk=0)
    )
    scored = by(
        scoring.score(ledger_df, DetectorWeights(1, 0, 0, 0, 0, 0), 40, detectors),
        "transaction_id",
    )
    assert {txn_id: list(row.values())[-2:] for txn_id, row in scored.items()} == {
        "on": [40.0, "Suspicious"],
        "under": [39.99, "Non-Suspicious"],
        "nowhere": [0.0, "Non-Suspicious"],
    }


def test_unscorable_transaction_has_null_index_and_is_not_suspicious(spark):
    ledger = [
        make_transaction("A", vendor_id=None, vendor_country="Sanctioned_Proxy_Alpha")
    ]
    (scored,) = rows(scoring.score(frame(spark, "ledger", ledger)))
    assert (scored["benford_pvalue"], scored["smurf_combined"]) == (1.0, 0.0)
    assert (scored["suspicion_index"], scored["suspicious_label"]) == (
        None,
        "Non-Suspicious",
    )


def test_baseline_smurfing_requires_four_small_transactions_and_non_null_vendor(spark):
    ledger_df = make_ledger(
        spark,
        three=transactions_on_days(0, 0, 0),
        four=[*transactions_on_days(0, 0, 0, 0), (0, 100.01)],
    )
    ledger_df = ledger_df.unionByName(
        ledger_df.withColumn("vendor_id", lit(None).cast("string"))
    )
    labelled_df = baseline.label_by_rules(
        ledger_df, baseline.AmountThresholds(small=100.0, high=1e9)
    )
    flag_counts_df = labelled_df.groupBy("vendor_id").agg(
        F.sum("smurfing_risk").alias("deals")
    )
    assert by(flag_counts_df, "vendor_id", "deals") == {"three": 0, "four": 4, None: 0}


def test_risk_categories_include_their_upper_bound(spark):
    expected = {
        20.0: "Low Risk",
        20.01: "Medium Risk",
        35 + 1e-12: "Medium Risk",
        35.01: "High Risk",
    }
    fact_df = make_ledger(
        spark, **{str(mean): [(0, mean)] for mean in [*expected, None]}
    ).selectExpr("*", "total_value_usd AS usi_score", "0 AS suspicious_flag")
    categories = by(
        star.build_vendor_dimension(fact_df), "avg_usi_score", "vendor_risk_category"
    )
    assert categories == expected | {None: None}
