"""Compare models fitted from moments with brute-force solutions on the full design matrix."""

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tests.support import (
    by,
    make_transaction,
    frame,
    rows,
    run_reference_sql,
    read_table_rows,
)
from tradeassay.config import JURISDICTION_RISK
from tradeassay.operators import pricing
from tradeassay.operators.regression import (
    fit_linear,
    prediction,
    r_squared,
    standardise,
)
from tradeassay.plans import detectors, regression, streams

COEFFICIENTS = ("intercept", *pricing.SLOPE_COLUMNS)


def solve_min_norm_least_squares(design, target):
    """Solve least squares in exact fractions; a tiny ridge term selects the minimum-norm fit."""
    augmented = np.array(
        [[Fraction(x) for x in [*row, y]] for row, y in zip(design, target)]
    )
    system = augmented[:, :-1].T @ augmented
    for pivot in range(len(system)):
        system[pivot, pivot] += Fraction(1, 10**40)
    for pivot in range(len(system)):
        row = system[pivot] / system[pivot, pivot]
        system -= np.outer(system[:, pivot], row)
        system[pivot] = row
    return system[:, -1].astype(float)


def price_features(row):
    method = row["payment_method"]
    payment_dummies = [
        float(method == "Letter_of_Credit"),
        float(method == "Open_Account"),
    ]
    return [
        1.0,
        row["market_spot_price"],
        math.log1p(row["volume_mt"]),
        *payment_dummies,
    ]


def brute_force_models(ledger):
    required_columns = ("commodity", "market_spot_price", "unit_price_usd", "volume_mt")
    groups = defaultdict(list)
    for row in ledger:
        if (
            all(row[name] is not None for name in required_columns)
            and row["volume_mt"] > -1
        ):
            groups[row["commodity"]].append(row)
    models = {}
    for commodity, group_rows in groups.items():
        design = np.array([price_features(row) for row in group_rows])
        prices = np.array([row["unit_price_usd"] for row in group_rows])
        theta = solve_min_norm_least_squares(design, prices)
        sigma = np.std(prices - design @ theta)
        models[commodity] = {
            "commodity": commodity,
            "n_rows": len(group_rows),
            **dict(zip(COEFFICIENTS, theta)),
            "sigma": sigma if sigma >= 1e-6 * np.abs(prices).mean() else 0,
            "r2": 1 - sigma**2 / prices.var() if np.ptp(prices) else 0,
        }
    return models


def assert_models_match_brute_force(models_df, ledger):
    actual = by(models_df, "commodity")
    expected = brute_force_models(ledger)
    assert actual.keys() == expected.keys()
    for commodity, model in expected.items():
        assert actual[commodity] == pytest.approx(model, abs=1e-6)


def build_pooled_regression_data(data_dir, commodity=None):
    columns = ("volume_mt", "market_spot_price", "risk", "unit_price_usd")
    transactions = (
        row | {"risk": 10 * JURISDICTION_RISK.get(row["vendor_country"], 0.5)}
        for row in read_table_rows(data_dir, "ledger")
        if commodity in (None, row["commodity"])
    )
    matrix = np.array(
        [[1, *(row[name] for name in columns)] for row in transactions], dtype=float
    )
    matrix = matrix[~np.isnan(matrix).any(axis=1)]
    return matrix[:, :-1], matrix[:, -1]


@pytest.mark.parametrize(
    "plan", [detectors.price_model_fit, streams.stream_price_model_refresh]
)
def test_price_models_match_exact_arithmetic(spark, any_data, plan):
    assert_models_match_brute_force(
        plan(spark, any_data), read_table_rows(any_data, "ledger")
    )


def test_underdetermined_models_use_minimum_norm_solution(spark):
    rng = np.random.default_rng(5)
    methods = [["Wire"], ["Open_Account"], ["Open_Account", "Letter_of_Credit"]]
    ledger = [
        make_transaction(
            f"{group}-{index}",
            commodity=f"C{group}",
            market_spot_price=(
                1_450.1 if group % 2 else round(rng.normal(8_000, 500), 2)
            ),
            volume_mt=0.0 if group % 5 == 0 else round(rng.uniform(0, 200), 2),
            unit_price_usd=(
                1_500.3 if group % 11 == 0 else round(rng.normal(8_000, 700), 2)
            ),
            payment_method=str(rng.choice(methods[group % 3])),
        )
        for group in range(210)
        for index in range(group % 7 + 1)
    ]
    assert_models_match_brute_force(
        pricing.fit_price_models(frame(spark, "ledger", ledger).repartition(5)), ledger
    )


def test_streaming_price_scoring_uses_stored_models(spark, any_data):
    models = brute_force_models(read_table_rows(any_data, "ledger"))
    actual = by(streams.stream_price_scoring(spark, any_data), "line_id")
    valid_lines = [
        line
        for line in run_reference_sql("feed_lines", any_data)
        if line["reason"] is None
    ]
    assert actual.keys() == {line["line_id"] for line in valid_lines}
    for line in valid_lines:
        model, expected = models.get(line["commodity"]), [None, None, 0]
        if model and line["volume_mt"] > -1:
            predicted_price = np.dot(
                price_features(line), [model[name] for name in COEFFICIENTS]
            )
            zscore = (
                (line["unit_price_usd"] - predicted_price) / model["sigma"]
                if model["sigma"]
                else 0
            )
            expected = [predicted_price, zscore, int(abs(zscore) > 2.5)]
        assert list(actual[line["line_id"]].values())[3:] == pytest.approx(
            expected, abs=1e-7
        )


def test_pooled_fit_and_equation_match_exact_solution(spark, any_data):
    design, prices = build_pooled_regression_data(any_data)
    theta = solve_min_norm_least_squares(design, prices)
    r2 = 1 - np.var(prices - design @ theta) / prices.var()
    expected_equation = (
        "y = {:.4f} {:+.4f}·Volume_MT {:+.4f}·Market_Price {:+.4f}·Country_Risk".format(
            *theta
        )
    )
    (fit,) = rows(regression.price_regression_normal(spark, any_data))
    assert fit.pop("equation") == expected_equation
    assert list(fit.values()) == pytest.approx([len(prices), *theta, r2], rel=1e-9)


def test_price_effects_are_fitted_per_commodity(spark, any_data):
    actual = by(regression.commodity_price_effects(spark, any_data), "commodity")
    assert (
        actual.keys() >= brute_force_models(read_table_rows(any_data, "ledger")).keys()
    )
    for commodity, fit in actual.items():
        design, prices = build_pooled_regression_data(any_data, commodity)
        expected = [len(prices), *solve_min_norm_least_squares(design, prices)]
        assert list(fit.values())[1:-1] == pytest.approx(expected, abs=1e-6)


def test_price_overflow_does_not_affect_other_commodities(spark):
    ledger = [
        make_transaction("A"),
        make_transaction("B", unit_price_usd=1e300),
        make_transaction("C", commodity="Tin"),
    ]
    models_df = pricing.fit_price_models(frame(spark, "ledger", ledger))
    assert by(models_df, "commodity", "sigma") == {"Copper": None, "Tin": 0.0}


def test_predictions_use_pooled_fit(spark, any_data):
    design, prices = build_pooled_regression_data(any_data)
    residuals = prices - design @ solve_min_norm_least_squares(design, prices)
    actual = rows(regression.price_regression_predictions(spark, any_data))
    assert sorted(row["residual"] for row in actual) == pytest.approx(
        sorted(residuals), abs=1e-7
    )
    assert all(
        row["unit_price_usd"] - row["predicted_price"] == row["residual"]
        for row in actual
    )


def test_gradient_descent_steps_match_full_batch_reference(spark, any_data):
    design, prices = build_pooled_regression_data(any_data)
    design[:, 1:] = (design[:, 1:] - design[:, 1:].mean(axis=0)) / design[:, 1:].std(
        axis=0
    )
    steps = by(regression.price_regression_descent(spark, any_data), "iteration")
    assert len(steps) == 1_000
    theta = np.zeros(4)
    for iteration in range(1_000):
        errors = design @ theta - prices
        theta -= 0.1 * design.T @ errors / len(errors)
        expected = [iteration, np.mean(errors**2) / 2, *theta]
        assert list(steps[iteration].values()) == pytest.approx(expected, abs=1e-6)


def test_gradient_descent_converges_to_normal_equation_solution(spark, any_data):
    design, prices = build_pooled_regression_data(any_data)
    terms = rows(regression.price_regression_compare(spark, any_data))
    assert terms[0]["descent_scaled_coef"] == pytest.approx(prices.mean())
    coefficients = solve_min_norm_least_squares(design, prices)
    for term, coefficient, stddev in zip(terms, coefficients, design.std(axis=0)):
        assert [term["normal_coef"], term["descent_coef"]] == pytest.approx(
            [coefficient] * 2
        )
        assert term["abs_difference"] == abs(term["normal_coef"] - term["descent_coef"])
        assert term["r2_descent"] == pytest.approx(term["r2_normal"])
        if term["term"] != "intercept":
            assert term["descent_scaled_coef"] == pytest.approx(coefficient * stddev)


def test_empty_input_produces_no_model(spark, empty_data):
    (fit,) = rows(regression.price_regression_normal(spark, empty_data))
    assert list(fit.values()) == [0] + [None] * 6
    assert rows(regression.price_regression_descent(spark, empty_data)) == []
    assert rows(regression.price_regression_predictions(spark, empty_data)) == []
    assert rows(detectors.price_model_fit(spark, empty_data)) == []
    coefficients = by(
        regression.price_regression_compare(spark, empty_data), "term", "normal_coef"
    )
    assert list(coefficients.values()) == [None] * 4


def test_grouped_fit_on_arbitrary_columns_can_be_evaluated_on_other_rows(spark):
    points_df = spark.range(200).selectExpr(
        "id % 2 AS side", "id * 1D AS x", "3 + id * (id % 2) AS y"
    )
    models = by(fit_linear(points_df, ["x"], "y", by=["side"]), "side", "exact")
    assert [models[side]["slopes"][0] for side in (0, 1)] == pytest.approx([0, 1])
    predicted = prediction(models[1]["intercept"], {"x": models[1]["slopes"][0]})
    metrics_df = points_df.groupBy("side").agg(r_squared("y", predicted).alias("r2"))
    assert by(metrics_df, "side", "r2") == pytest.approx({0: 0, 1: 1})


def test_constant_feature_standardises_to_zero(spark):
    constant_df = spark.range(1_000, numPartitions=7).selectExpr("0.1D AS x")
    assert {row["z"] for row in rows(standardise(constant_df, {"x": "z"}))} == {0.0}
