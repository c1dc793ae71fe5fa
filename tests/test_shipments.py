"""Tests for delay grading, delay outlier detection and shipment loss prediction."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from tests.support import BASE_TIMESTAMP, by, frame, rows, read_table_rows
from tradeassay.ml.losses import with_expected_loss
from tradeassay.operators.additive_model import fit_two_factors
from tradeassay.operators.shipments import grade_delays, flag_delay_outliers
from tradeassay.plans import shipments


def make_shipment(
    shipment_id,
    delay_days,
    origin="CHL",
    destination="CHN",
    incoterm="FOB",
    **overrides,
):
    timestamps = {
        "deal_at": BASE_TIMESTAMP,
        "shipped_at": BASE_TIMESTAMP + dt.timedelta(delay_days),
    }
    route = {"origin": origin, "destination": destination, "incoterm": incoterm}
    return {"shipment_id": shipment_id, **timestamps, **route, **overrides}


def fit_dummy_regression(target, *factors):
    dummies = [
        [value == level for value in factor]
        for factor in factors
        for level in set(factor)
    ]
    design_matrix = np.array(dummies, dtype=float).T
    return (
        design_matrix @ np.linalg.lstsq(design_matrix, np.array(target, dtype=float))[0]
    )


def test_delay_grades_at_boundaries(spark):
    cases = {
        (-1 / 24,): "INVALID",
        (0,): "LOW",
        (34.99,): "LOW",
        (35,): "NORMAL",
        (60.99,): "NORMAL",
        (61,): "MEDIUM",
        (90,): "MEDIUM",
        (91,): "HIGH",
        (150,): "HIGH",
        (151,): "CRITICAL",
        (45, "AUS", "JPN", "cif"): "NORMAL",
        (45, "AUS", "JPN", "CIF "): "MEDIUM",
        (30, "JPN", "AUS", None): "LOW",
    }
    records = [
        make_shipment(shipment_id, *case) for shipment_id, case in enumerate(cases)
    ]
    df = frame(spark, "shipments", records)
    assert by(grade_delays(df), "shipment_id", "risk_level") == dict(
        enumerate(cases.values())
    )


def test_fitted_delays_match_dummy_variable_regression(spark, any_data):
    required_columns = ("deal_at", "shipped_at", "origin", "destination")
    valid_rows = [
        row
        for row in read_table_rows(any_data, "shipments")
        if all(row[name] is not None for name in required_columns)
        and row["shipped_at"] >= row["deal_at"]
    ]
    delays = [(row["shipped_at"] - row["deal_at"]).days for row in valid_rows]
    routes = [(row["origin"], row["destination"]) for row in valid_rows]
    incoterms = [
        "FOB" if row["incoterm"] is None else row["incoterm"].upper()
        for row in valid_rows
    ]
    fitted = fit_dummy_regression(delays, routes, incoterms)
    zscores = (delays - fitted) / np.std(delays - fitted)

    actual = by(shipments.detect_delay_outliers(spark, any_data), "shipment_id")
    assert len(actual) == len(valid_rows)
    for row, *expected in zip(valid_rows, delays, fitted, zscores):
        *metrics, is_outlier = list(actual[row["shipment_id"]].values())[1:]
        assert metrics == pytest.approx(expected, abs=1e-8)
        assert is_outlier == (abs(expected[-1]) > 2.5)


def test_two_factor_fit_with_disconnected_components(spark):
    rng = np.random.default_rng(1)
    component = rng.integers(0, 2, 120)
    columns = {
        "group": [*(component * 10 + rng.integers(0, 9, 120)), 99],
        "level": [*(component * 10 + rng.integers(0, 3, 120)), 99],
        "y": rng.normal(50, 20, 121),
    }
    df = spark.createDataFrame(pa.table(columns))
    model = fit_two_factors(df, "y", ["group"], "level")
    cells = {
        (row["group"], row["level"]): row["fitted"] for row in rows(model.cells.frame)
    }
    expected = fit_dummy_regression(columns["y"], columns["group"], columns["level"])
    actual = [cells[key] for key in zip(columns["group"], columns["level"])]
    assert actual == pytest.approx(expected, abs=1e-8)
    assert model.sigma == pytest.approx(np.std(columns["y"] - expected))


def test_two_factor_fit_with_thousands_of_levels(spark):
    rng = np.random.default_rng(2)
    groups = rng.zipf(1.5, 50_000) % 300
    levels = rng.integers(0, 3_000, 50_000)
    target = groups + levels % 17 + rng.normal(0, 5, 50_000)
    df = spark.createDataFrame(
        pa.table({"group": groups, "level": levels, "y": target})
    )
    model = fit_two_factors(df, "y", ["group"], "level")
    cells = {
        (row["group"], row["level"]): row["fitted"] for row in rows(model.cells.frame)
    }
    residuals = target.copy()
    for factor in (groups, levels) * 100:
        means = np.bincount(factor, residuals) / np.maximum(np.bincount(factor), 1)
        residuals -= means[factor]
    assert np.allclose(
        [cells[key] for key in zip(groups, levels)], target - residuals, 0, 1e-7
    )


def test_perfect_fit_has_no_outliers(spark):
    records = [
        make_shipment(1, 40),
        make_shipment(2, 47, incoterm="CIF"),
        make_shipment(3, 300, "PER"),
    ]
    outliers_df = flag_delay_outliers(frame(spark, "shipments", records))
    assert by(outliers_df, "shipment_id", "residual_z") == {1: 0.0, 2: 0.0, 3: 0.0}


def test_loss_model_beats_mean_baseline_and_matches_total_loss(spark, sample_data):
    predictions = rows(shipments.predict_shipment_loss(spark, sample_data))
    labeled = [
        row
        for row in predictions
        if row["loss_usd"] is not None and row["loss_usd"] >= 0
    ]
    losses, expected_losses = np.array(
        [(row["loss_usd"], row["expected_loss"]) for row in labeled]
    ).T

    def deviance(predicted):
        return np.mean(
            4 * (np.sqrt(losses) - np.sqrt(predicted)) ** 2 / np.sqrt(predicted)
        )

    assert deviance(expected_losses) <= 0.9 * deviance(losses.mean())
    assert expected_losses.sum() == pytest.approx(losses.sum(), rel=0.15)


def test_valid_shipments_have_positive_finite_expected_loss(spark, any_data):
    losses_by_id = {
        row["shipment_id"]: row["loss_usd"]
        for row in read_table_rows(any_data, "shipments")
        if None not in (row["deal_at"], row["shipped_at"], row["cargo_value_usd"])
        and row["cargo_value_usd"] >= 0
    }
    predictions = by(shipments.predict_shipment_loss(spark, any_data), "shipment_id")
    assert {
        shipment_id: row["loss_usd"] for shipment_id, row in predictions.items()
    } == losses_by_id
    assert all(0 < row["expected_loss"] < np.inf for row in predictions.values())


@pytest.mark.parametrize(
    "losses", [[None], [0.0, 0.0], [5.0], [0.0, 0.0, 0.0, 900.0, None]]
)
def test_loss_model_handles_sparse_losses(spark, losses):
    records = [
        make_shipment(i, 30 * i, cargo_value_usd=10.0**i, loss_usd=loss)
        for i, loss in enumerate(losses)
    ]
    predictions = rows(with_expected_loss(frame(spark, "shipments", records)))
    assert len(predictions) == len(losses)
    assert all(0 < row["expected_loss"] < np.inf for row in predictions)


def test_expected_loss_increases_with_delay_and_cargo_value(spark):
    labeled = [
        make_shipment(
            n, 10 * n, cargo_value_usd=1_000.0 * (1 + n % 3), loss_usd=n * (1.0 + n % 3)
        )
        for n in range(30)
    ]
    cases = [(400, 1_000.0), (800, 1_000.0), (800, 1_001.0)]
    unlabeled = [
        make_shipment(30 + n, days, cargo_value_usd=value)
        for n, (days, value) in enumerate(cases)
    ]
    df = frame(spark, "shipments", labeled + unlabeled)
    predictions = by(with_expected_loss(df), "shipment_id", "expected_loss")
    assert predictions[30] < predictions[31] < predictions[32]


def test_empty_input_returns_no_rows(spark, empty_data):
    assert rows(shipments.detect_delay_outliers(spark, empty_data)) == []
    assert rows(shipments.predict_shipment_loss(spark, empty_data)) == []


def test_two_factor_fit_converges_after_many_iterations(spark):
    # Each group links adjacent levels, so an effect needs one iteration per level to propagate.
    chain = [
        (group, level, level**1.5)
        for group in range(21)
        for level in (group, group + 1)
    ]
    df = spark.createDataFrame(chain, "group int, level int, delay double")
    model = fit_two_factors(df, "delay", ["group"], "level")
    for cell in rows(model.cells.frame):
        assert cell["fitted"] == pytest.approx(cell["level"] ** 1.5, abs=1e-7)
