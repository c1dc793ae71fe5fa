"""Test reports on small datasets against hand-calculated results."""

import datetime as dt
import math

import pytest

from tests.support import BASE_DATE, BASE_TIMESTAMP, make_transaction, frame
from tradeassay.ml.features import one_hot_encode
from tradeassay.operators import (
    cargo,
    governance,
    monitoring,
    origins,
    prices,
    quality,
    shipments,
    star,
    trade_flows,
    triage,
)


def on(days):
    return BASE_DATE + dt.timedelta(days)


def table(spark, name, columns, *records, **defaults):
    """Build an input table from tuples of values for a subset of its columns."""
    return frame(
        spark, name, [defaults | dict(zip(columns.split(), row)) for row in records]
    )


def ledger(spark, columns, *records):
    """Build a ledger of default transactions (T00, T01, ...), overriding the given columns."""
    overrides = (dict(zip(columns.split(), row)) for row in records)
    return frame(
        spark,
        "ledger",
        [make_transaction(f"T{n:02d}", **values) for n, values in enumerate(overrides)],
    )


def assert_rows(df, *expected, ordered=False):
    actual = [tuple(row) for row in df.collect()]
    if not ordered:
        actual, expected = sorted(actual, key=repr), sorted(expected, key=repr)
    assert actual == [pytest.approx(row) for row in expected]


def test_sanction_exposure_matches_keyword_case_insensitively_and_list_exactly(spark):
    ledger_df = ledger(
        spark,
        "vendor_country total_value_usd",
        *[
            ("Iran", 1.0),
            ("Iran", 0.25),
            ("Iran", None),
            ("UNSANCTIONED", 5.0),
            ("Syria", None),
        ],
        *[("iran", 9.0), ("Cuba", 9.0), (None, 9.0)],
    )
    expected = (
        ("UNSANCTIONED", 1, 5.0, 5.0),
        ("Iran", 3, 1.25, 0.63),
        ("Syria", 1, None, None),
    )
    assert_rows(
        monitoring.compute_sanction_exposure(ledger_df), *expected, ordered=True
    )
    assert_rows(
        monitoring.find_misspelt_sanctioned_countries(ledger_df),
        ("iran", "Iran", 1, 9.0),
    )


def test_structuring_band_ends_at_9999_and_requires_three_transactions(spark):
    amounts = {
        "A": [8_000.0, 9_999.0, 9_000.0, 7_999.99],
        "B": [8_000.0, 9_000.0, 9_999.5],
    }
    amounts |= {"C": [9_000.0] * 3, None: [9_000.0] * 3}
    records = [
        (v, amount, on(n))
        for v, values in amounts.items()
        for n, amount in enumerate(values)
    ]
    ledger_df = ledger(spark, "vendor_id total_value_usd txn_date", *records)
    expected = ("A", "Japan", 3, 26_999.0, on(0), on(2)), (
        "C",
        "Japan",
        3,
        27_000.0,
        on(0),
        on(2),
    )
    assert_rows(monitoring.find_structuring_vendors(ledger_df), *expected, ordered=True)
    assert_rows(
        monitoring.count_flags(monitoring.compliance_flags(ledger_df)), (13, 0, 11, 0)
    )


def test_price_deviation_equal_to_threshold_is_not_flagged(spark):
    records = (
        ("Tin", 115.0, 100.0),
        ("Tin", 84.0, 100.0),
        ("Tin", 50.0, 0.0),
        (None, None, 7.0),
    )
    ledger_df = ledger(spark, "commodity unit_price_usd market_spot_price", *records)
    expected = ("Tin", 3, 83.0, 66.67, 15.5, 1), (None, 1, None, 7.0, None, 0)
    assert_rows(
        monitoring.summarise_price_deviations(ledger_df), *expected, ordered=True
    )


def test_spike_lookback_includes_day_seven_and_excludes_day_eight(spark):
    days = {
        "within": [0] * 8 + [7] * 2,
        "beyond": [0] * 8 + [8] * 2,
        "one day": [3] * 10 + [4],
    }
    records = [(vendor, on(day)) for vendor, offsets in days.items() for day in offsets]
    ledger_df = ledger(spark, "vendor_id txn_date", *records, *[("undated", None)] * 10)
    expected_weekly = ("one day", "Japan", 11, 11), ("within", "Japan", 2, 10)
    assert_rows(
        monitoring.find_velocity_spikes(ledger_df), *expected_weekly, ordered=True
    )
    assert_rows(
        monitoring.find_same_day_spikes(ledger_df), ("one day", "Japan", 10, 1, 10)
    )


@pytest.fixture
def releases(spark):
    return table(
        spark,
        "country_indicators",
        "iso3 obs_year indicator_code obs_value released_on",
        ("JPN", 2020, "CC.EST", 1.0, on(0)),
        ("JPN", 2020, "RL.EST", 2.0, on(0)),
        ("JPN", 2020, "RL.EST", None, on(1)),
        ("JPN", 2020, "NE.TRD.GNFS.ZS", 20.0, on(0)),
        ("JPN", 2022, "PV.EST", 1.0, on(0)),
        ("CHN", 2020, "NE.TRD.GNFS.ZS", 40.0, on(0)),
        ("CHN", 2021, "GE.EST", -0.5, on(0)),
        ("CHL", 2020, "NE.TRD.GNFS.ZS", 120.0, on(0)),
    )


def test_risk_score_excludes_values_revised_to_null_and_uses_filtered_median(releases):
    def compute_scores(*filters):
        risk_df = governance.with_governance_risk(
            governance.indicator_panel(releases, *filters)
        )
        return risk_df.select("iso3", "obs_year", "composite_risk_score")

    expected = (
        ("JPN", 2020, -0.25),
        ("JPN", 2022, None),
        ("CHN", 2020, 0.0),
        ("CHL", 2020, 2.0),
    )
    assert_rows(compute_scores(), *expected, ("CHN", 2021, 0.5))
    assert_rows(
        compute_scores(["CHN", "CHL"], [2020]), ("CHN", 2020, 0.5), ("CHL", 2020, 0.5)
    )
    series_df = governance.build_yearly_series(releases, "RL.EST", "JPN", 2020, 2021)
    assert_rows(series_df, (2020, None, on(1)), (2021, None, None))


def test_countries_with_equal_risk_share_a_rank(releases):
    panel_df = governance.build_dense_panel(releases, ["CHN", "CHL"], [2020, 2021])
    assert_rows(
        governance.rank_countries_by_risk(governance.with_governance_risk(panel_df)),
        ("CHL", 2020, 80.0, 0.5, 1, None),
        ("CHL", 2021, 80.0, None, None, None),
        ("CHN", 2020, 80.0, 0.5, 1, None),
        ("CHN", 2021, 80.0, 0.5, 1, 0.0),
    )


def test_exposure_uses_latest_score_as_of_transaction_year(spark, releases):
    risk_df = governance.with_governance_risk(governance.indicator_panel(releases))
    ledger_df = ledger(
        spark, "txn_date", (BASE_DATE,), (BASE_DATE,), (dt.date(2019, 1, 1),), (None,)
    )
    countries_df = table(spark, "countries", "iso3 country_name", ("JPN", "Japan"))
    exposure_df = governance.compute_yearly_exposure(ledger_df, countries_df, risk_df)
    actual_df = exposure_df.select(
        "txn_year", "total_value_usd", "score_year", "composite_risk_score"
    )
    assert_rows(actual_df, (2023, 48_600.0, 2020, -0.25), (2019, 24_300.0, None, None))


@pytest.fixture
def scored(spark):
    """Return five transactions with suspicion indices of 35, 35, 20, 50 and null."""
    records = [("A", "Iran", 100.0), ("A", "Peru", 300.0), ("B", "Iran", 200.0)]
    records += [("C", None, 400.0), (None, "Chile", None)]
    return (
        ledger(spark, "vendor_id vendor_country total_value_usd", *records)
        .selectExpr(
            "*",
            "array(35D, 35D, 20D, 50D, null)[int(right(transaction_id, 1))] AS points",
        )
        .selectExpr(
            "*",
            "points AS suspicion_index",
            "if(points >= 35, 'Suspicious', 'Non-Suspicious') AS suspicious_label",
            "int(vendor_country <=> 'Iran') AS ofac_flag",
            "0.5D AS jurisdiction_risk",
            "if(points = 50, -9D, 2.5D) AS price_zscore",
            *(f"1D AS {name}_pvalue" for name in ("benford", "mahalanobis")),
            *(f"0D AS {name}" for name in ("smurf_combined", "velocity_score")),
            *(
                f"0 AS {name}_anomaly"
                for name in ("price", "benford", "smurf", "velocity")
            ),
            "1 AS statistical_outlier",
        )
    )


def test_summary_ignores_null_indices_and_review_queue_breaks_ties_by_id(scored):
    assert_rows(
        triage.summary(scored), (5, 3, 2, 60.0, 35.0, 35.0, 50.0, 2, 0, 0, 0, 0, 5)
    )
    assert_rows(
        triage.build_monthly_review_queue(scored, length=2),
        (BASE_DATE, 1, "T03", "C", 400.0, 50.0, "pricing"),
        (BASE_DATE, 2, "T00", "A", 100.0, 35.0, "jurisdiction"),
    )


def test_tuning_grid_threshold_is_inclusive(scored):
    # With all detectors, four rows score 25 and one scores 37.5. Without pricing, all score 16.67.
    labelled_df = scored.withColumn(
        "is_fraud_ground_truth", (scored.points >= 35).cast("int")
    )
    grid_df = triage.build_tuning_grid(labelled_df, thresholds=[25, 26]).filter(
        "dropped IN ('none', 'pricing')"
    )
    assert_rows(
        grid_df,
        ("none", 25, 5, 3, 1, 0, 0.75, 1.0),
        ("none", 26, 1, 1, 0, 2, 1.0, 1 / 3),
        ("pricing", 25, 0, 0, 0, 3, 0.0, 0.0),
        ("pricing", 26, 0, 0, 0, 3, 0.0, 0.0),
    )


def test_mean_index_of_35_is_medium_risk_and_share_totals_include_null_countries(
    scored,
):
    fact_df = star.build_fact_table(scored)
    assert_rows(
        star.build_vendor_dimension(fact_df, scored),
        ("A", "Iran", 2, 400.0, 35.0, 2, "Medium Risk"),
        ("B", "Iran", 1, 200.0, 20.0, 0, "Low Risk"),
        ("C", None, 1, 400.0, 50.0, 1, "High Risk"),
    )
    assert_rows(
        star.compute_headline_measures(fact_df),
        (1_000.0, 5, 3, 800.0, 60.0, 35.0, 1, 40.0),
    )
    iran_df = star.build_measure_cube(fact_df).filter(
        "sliced_by = 'country' AND vendor_country = 'Iran'"
    )
    assert_rows(
        iran_df,
        ("country", "Iran", None, None, 300.0, 2, 1, 100.0, 50.0, 27.5, 0, 100.0),
    )
    expected_ranking = (
        (1, "Iran", 300.0, 30.0),
        (2, "Peru", 300.0, 30.0),
        (3, "Chile", 0.0, 0.0),
    )
    assert_rows(star.top_countries(fact_df), *expected_ranking)


def test_case_files_count_independent_warnings(spark, scored):
    vendors_df = star.build_vendor_dimension(star.build_fact_table(scored), scored)
    delays = [("T03", True), ("T03", None), ("T00", False), ("unknown", True)]
    delays_df = spark.createDataFrame(
        delays, "transaction_id string, is_anomaly boolean"
    )
    profiles_df = spark.createDataFrame(
        [("C", "HIGH"), ("A", "MEDIUM")], ["entity_id", "risk_level"]
    )
    cases_df = triage.build_case_files(vendors_df, scored, delays_df, profiles_df)
    actual_df = cases_df.select(
        "vendor_id", "shipment_count", "delay_anomaly_count", "warning_sources"
    )
    assert_rows(actual_df, ("A", 1, 0, 0), ("B", 0, 0, 0), ("C", 2, 1, 3))


def test_prices_use_latest_download_and_skip_days_without_close_price(spark):
    closes = [(-1, 100.0, 0), (0, 999.0, 0), (0, 110.0, 1), (1, 105.0, 0), (1, 0.0, 1)]
    closes.append((70, 99.0, 0))
    records = [
        (on(day), close, BASE_TIMESTAMP + dt.timedelta(fetch_day))
        for day, close, fetch_day in closes
    ]
    raw_bars_df = table(
        spark, "price_bars", "bar_date close_price fetched_at", *records, ticker="CU"
    )
    bars_df = prices.get_traded_bars(raw_bars_df)
    expected_stats = ("CU", 3, on(-1), on(70), 99.0, 110.0, 99.0, math.sqrt(0.02 * 252))
    assert_rows(prices.compute_volatility_by_ticker(bars_df), expected_stats)
    trend_df = prices.compute_monthly_trend(bars_df).select("last_close", "change_pct")
    assert_rows(trend_df, (100.0, None), (110.0, 10.0), (99.0, None))
    head_tail_df = prices.get_head_tail_bars(bars_df, count=1).select(
        "side", "close_price"
    )
    assert_rows(head_tail_df, ("first", 100.0), ("last", 99.0))
    assert_rows(
        prices.filter_recent_bars(bars_df, months=2).select("close_price"), (99.0,)
    )

    commodities_df = table(
        spark, "commodities", "commodity ticker quote_factor", ("Copper", "CU", 10.0)
    )
    invoices = (
        (on(-2), 1.0),
        (on(-1), 1_080.0),
        (on(69), 990.0),
        (on(400), 990.0),
        (None, 1.0),
    )
    ledger_df = ledger(spark, "txn_date unit_price_usd", *invoices)
    assert_rows(
        prices.compare_invoices_to_market(ledger_df, bars_df, commodities_df).drop(
            "ticker"
        ),
        ("T00", None, None, None, 0),
        ("T01", on(-1), 1_000.0, 0.08, 0),
        ("T02", on(0), 1_100.0, -0.1, 1),
        ("T03", on(70), 990.0, 0.0, 0),
        ("T04", None, None, None, 0),
    )


def make_trade_flows(spark, *records):
    columns = "record_id reporter_code partner_code flow_code primary_value net_wgt fetched_at"
    defaults = {"fetched_at": BASE_TIMESTAMP, "cmd_code": "7403", "ref_period": "2023"}
    flows_df = table(spark, "trade_flows", columns, *records, **defaults)
    return flows_df.withColumn("partner_desc", flows_df.partner_code)


def test_customs_reports_use_latest_record_version(spark):
    flows_df = make_trade_flows(
        spark,
        (1, "CN", "CL", "M", "999", "1"),
        (1, "CN", "CL", "M", "60", "10", BASE_TIMESTAMP + dt.timedelta(1)),
        (2, "CN", "CL", "M", "40", "0"),
        (3, "CN", "CL", "M", "n/a", "5"),
        (4, "CN", "AU", "M", "100", None),
        (5, "CL", "CN", "X", "70", "n/a"),
    )
    market_columns = ["cmd_code", "ref_period", "market_price"]
    market_df = spark.createDataFrame([("7403", "2023", 8_000.0)], market_columns)
    network_keys = "cmd_code", "ref_period"
    declared_df = trade_flows.compare_declared_prices(flows_df, market_df).drop(
        *network_keys
    )
    assert_rows(declared_df, ("CN", "CL", "M", 1, 6_000.0, 8_000.0, 0.75))
    expected_ranking = [("CN", "M", 1, "AU", 100.0, 1), ("CN", "M", 2, "CL", 100.0, 3)]
    expected_ranking.append(("CL", "X", 1, "CN", 70.0, 1))
    assert_rows(
        trade_flows.top_partners(flows_df).drop(*network_keys), *expected_ranking
    )
    expected_gaps = [("CL", "CN", 1, 3, 70.0, 100.0, -30.0, -1.0)]
    expected_gaps.append(("AU", "CN", 0, 1, 0.0, 100.0, -100.0, -1.0))
    assert_rows(
        trade_flows.compute_mirror_gaps(flows_df).drop(*network_keys), *expected_gaps
    )


def test_sanctioned_metal_is_traced_through_hubs_and_cycles(spark):
    # The sanctioned export shares of A and B are a = (50 + 50 b) / 200 and b = 200 a / 200,
    # so both are 1/3.
    routes = [
        ("A", "RU", 50),
        ("A", "B", 50),
        ("B", "A", 200),
        ("C", "B", 90),
        ("RU", "C", 9),
    ]
    routes += [("X", "Y", 5), ("Y", "X", 5), ("A", "A", 70)]
    flows_df = make_trade_flows(
        spark, *((n, *route[:2], "M", str(route[2])) for n, route in enumerate(routes))
    )
    countries_df = table(
        spark, "countries", "country_name numeric_code", ("Russia", "RU")
    )
    assert_rows(
        origins.trace_imports(flows_df, countries_df).drop("cmd_code", "ref_period"),
        ("A", 100.0, 50.0, 200 / 3),
        ("B", 200.0, 0.0, 200 / 3),
        ("C", 90.0, 0.0, 30.0),
        ("RU", 9.0, 0.0, 3.0),
        ("X", 5.0, 0.0, 0.0),
        ("Y", 5.0, 0.0, 0.0),
    )
    unknown_origin_df = origins.trace_imports(flows_df, countries_df, ["Atlantis"])
    assert_rows(unknown_origin_df.select("traced_usd").distinct(), (0.0,))


def test_trade_network_size_limit_counts_only_hubs(spark):
    routes = [("HUB", "RU", 2000), *(("HUB", f"from {n}", 1) for n in range(6000))]
    routes += [(f"to {n}", "HUB", 1) for n in range(6000)]
    flows_df = make_trade_flows(
        spark, *((n, *route[:2], "M", str(route[2])) for n, route in enumerate(routes))
    )
    countries_df = table(
        spark, "countries", "country_name numeric_code", ("Russia", "RU")
    )
    traced_df = origins.trace_imports(flows_df, countries_df, max_hubs=1)
    assert_rows(traced_df.groupBy("traced_usd").count(), (2000.0, 1), (0.25, 6000))
    with pytest.raises(ValueError, match="max_hubs"):
        origins.trace_imports(flows_df, countries_df, max_hubs=0)


def test_route_summaries_value_mismatches_and_orphan_shipments(spark):
    shipment_specs = [
        (-1, "T00", 60.0),
        (40, "T00", 60.0),
        (91, "T01", 79.0),
        (None, "T02", None),
    ]
    shipment_specs += [(None, "t00", 1.0), (None, None, 1.0)]
    records = [
        (n, delay and BASE_TIMESTAMP + dt.timedelta(delay), *rest)
        for n, (delay, *rest) in enumerate(shipment_specs)
    ]
    columns = "shipment_id shipped_at transaction_id cargo_value_usd"
    defaults = {"deal_at": BASE_TIMESTAMP, "origin": "CHL", "destination": "CHN"}
    shipments_df = table(spark, "shipments", columns, *records, **defaults)
    ledger_df = ledger(spark, "total_value_usd", (100.0,), (100.0,), (100.0,))
    summary_df = shipments.summarise_routes(shipments.grade_delays(shipments_df))
    assert_rows(summary_df, ("CHL", "CHN", 6, 3, 1, 1, 2, 65.5, 20.5))
    assert_rows(
        shipments.find_value_mismatches(ledger_df, shipments_df),
        ("T01", "V1", 100.0, 1, 79.0, -0.21, "under"),
    )
    orphans_df = shipments.find_orphan_shipments(shipments_df, ledger_df).select(
        "shipment_id", "reason"
    )
    assert_rows(orphans_df, (4, "unknown_deal"), (5, "no_deal_named"))


def test_cargo_reconciliation_assigns_first_matching_status(spark):
    lots = [("T00", "7403", 60.0), ("T00", None, 60.0)]
    lots += [("T01", "7403", 120.01), ("T02", "7403", 79.0)]
    lots += [
        ("T03", "7502", None),
        ("T04", "7403", None),
        ("T06", "7502", 1.0),
        ("new", None, 2.0),
    ]
    bills = (
        (1, BASE_TIMESTAMP, lots),
        (2, BASE_TIMESTAMP, [("T05", "7403", 100.0)]),
        (2, BASE_TIMESTAMP + dt.timedelta(1), None),
    )
    latest_lots_df = cargo.get_latest_lots(
        table(spark, "bills_of_lading", "bill_id issued_at cargo", *bills)
    )
    ledger_df = ledger(spark, "total_value_usd", *[(100.0,)] * 6, (0.0,))
    commodities_df = table(
        spark, "commodities", "commodity hs_code", ("Copper", "7403")
    )
    assert_rows(
        cargo.reconcile(ledger_df, latest_lots_df, commodities_df),
        ("T00", 100.0, 2, 1, 120.0, "matched"),
        ("T01", 100.0, 1, 1, 120.01, "over_shipped"),
        ("T02", 100.0, 1, 1, 79.0, "under_shipped"),
        ("T03", 100.0, 1, 1, 0.0, "wrong_goods"),
        ("T04", 100.0, 1, 1, 0.0, "unvalued"),
        ("T05", 100.0, 0, 0, 0.0, "unshipped"),
        ("T06", 0.0, 1, 1, 1.0, "not_comparable"),
        ("new", None, 1, 1, 2.0, "uninvoiced"),
    )


def test_one_hot_encoding_drops_first_category_by_code_point(spark):
    records = ("Peru", "Tin"), ("chile", "Zinc"), (None, "Tin")
    ledger_df = ledger(spark, "vendor_country commodity", *records)
    actual = one_hot_encode(ledger_df).orderBy("transaction_id").collect()
    expected_encoding = (2, [0, 1], ["vendor_country_chile", "commodity_Zinc"])
    assert [row[-3:] for row in actual] == [(2, [], []), expected_encoding, (2, [], [])]


def test_quality_report_and_duplicate_detection_treat_nulls_as_equal(spark):
    records = [(None, 0.0, "wire")] * 3 + [("V1", None, None)]
    ledger_df = ledger(spark, "vendor_id volume_mt payment_method", *records)
    assert_rows(
        quality.build_quality_report(ledger_df).filter("failed_rows > 0"),
        ("missing", "vendor_id", 3, 4),
        ("missing", "volume_mt", 1, 4),
        ("missing", "payment_method", 1, 4),
        ("not_positive", "volume_mt", 3, 4),
        ("outside_domain", "payment_method", 3, 4),
        ("double_booked", "all", 2, 4),
    )
    duplicates_df = quality.find_duplicate_bookings(ledger_df)
    assert_rows(
        duplicates_df.select(duplicates_df.columns[:3]),
        ("T01", "T00", 3),
        ("T02", "T00", 3),
    )
