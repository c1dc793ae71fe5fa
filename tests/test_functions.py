"""Tests for the Column expressions, using Python's arithmetic and parsers as the reference."""

import csv
import datetime as dt
import io
import math
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, length, lit, transform

from tradeassay.functions.columns import (
    map_lookup,
    round_half_even,
    seconds_between,
    to_cents,
)
from tradeassay.functions.distributions import (
    BENFORD_PROBABILITIES,
    chi2_tail_even,
    chi_tail_3d,
    leading_digit,
)
from tradeassay.functions.parsing import (
    csv_fields,
    field_text,
    parse_date,
    parse_decimal,
)
from tradeassay.functions.rules import is_just_under_limit


def evaluate(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"x": list(values)}))
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert dict(zip(expected, evaluate(spark, column_fn, expected))) == expected


def test_parse_decimal_is_strict(spark):
    valid = {
        "1": 1.0,
        " -2.50 ": -2.5,
        "+.5": 0.5,
        "3.": 3.0,
        "4.9E+04": 49_000.0,
        "007": 7.0,
    }
    invalid = [
        "",
        ".",
        "1,250.00",
        "12f",
        "1d",
        "NaN",
        "inf",
        "0x1p3",
        "1e999",
        "1e",
        "5\n",
        "٣",
        None,
    ]
    assert_maps(spark, parse_decimal, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "02/29/2024"], dt.date(2024, 2, 29)
    )
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "29/02/2024",
        "2024-02-29 24:00:00",
        "0000-01-01",
    ]
    assert_maps(
        spark,
        parse_date,
        valid | dict.fromkeys([*invalid, "2024-02-29T10:00:00", None]),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\\né'), min_size=2, max_size=5), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trips_csv_writer_output(spark, records):
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    fields = evaluate(
        spark, lambda line: transform(csv_fields(line), field_text), lines
    )
    assert fields == [[field.strip(" ") for field in record] for record in records]


def test_csv_fields_returns_null_for_malformed_quoting(spark):
    assert_maps(
        spark, csv_fields, dict.fromkeys(['"a,b', 'a"b,c', '"a"b,c', ' "a",b', '"a""'])
    )


def test_long_quoted_field_is_not_truncated(spark):
    line = 'a,"' + 'x"",' * 200_000 + '"'
    assert evaluate(spark, lambda x: length(field_text(csv_fields(x)[1])), [line]) == [
        600_000
    ]


def test_leading_digit_matches_scientific_notation(spark):
    rng = random.Random(0)
    amounts = [
        digit * 10.0**power for digit in range(1, 10) for power in range(-12, 19)
    ]
    amounts += [999.99, 999.9999999999, 1.99999999999, 1.9999999999, 5e-324, 1.7e308]
    amounts += [10 ** rng.uniform(-3, 12) for _ in range(2_000)]
    assert evaluate(spark, leading_digit, amounts) == [
        int(f"{x:.10e}"[0]) for x in amounts
    ]
    assert_maps(spark, leading_digit, {0.0: None, -5.0: None, None: None})


def test_benford_probabilities_sum_to_one():
    assert sum(BENFORD_PROBABILITIES.values()) == pytest.approx(1)


def test_chi_tail_3d_matches_erfc(spark):
    distances = [step / 50 for step in range(600)] + [40.0, 1e3, 1e12]
    expected = [
        math.erfc(d / math.sqrt(2)) + d * math.sqrt(2 / math.pi) * math.exp(-d * d / 2)
        for d in distances
    ]
    assert evaluate(spark, chi_tail_3d, distances) == pytest.approx(
        expected, rel=1e-12, abs=1e-300
    )
    assert evaluate(spark, chi_tail_3d, [None, 1.0])[0] is None


def test_chi2_tail_even_matches_published_critical_values(spark):
    p_values = evaluate(
        spark, lambda x: chi2_tail_even(x, 8), [0.0, 15.507313056, 20.090235030, 1e9]
    )
    assert p_values == pytest.approx([1, 0.05, 0.01, 0], abs=1e-10)
    with pytest.raises(ValueError, match="even"):
        chi2_tail_even(lit(1.0), 3)


def test_round_half_even_tolerates_floating_point_error(spark):
    expected = {
        0.125: 0.12,
        0.135: 0.14,
        44.015 - 1e-13: 44.02,
        44.025 + 1e-13: 44.02,
        None: None,
    }
    assert_maps(spark, lambda x: round_half_even(x, 2), expected | {44.0149999: 44.01})


def test_to_cents_rounds_half_away_from_zero(spark):
    assert_maps(
        spark, to_cents, {0.125: 0.13, -0.125: -0.13, 1.005 - 1e-13: 1.01, 1.00499: 1.0}
    )


def test_is_just_under_limit_uses_non_negative_modulo(spark):
    expected = {
        849.99: False,
        850.0: True,
        999.0: True,
        999.5: False,
        1_850.0: True,
        -150.0: True,
    }
    expected |= {-850.0: False}
    assert_maps(
        spark, lambda x: is_just_under_limit(x, [1_000.0], (0.85, 0.999)), expected
    )


def test_seconds_between_ignores_daylight_saving(spark):
    start = expr("TIMESTAMP_NTZ '2023-03-12 01:00:00'")
    expected = {
        "2023-03-12 02:30:00": 5_400,
        "2023-03-13 01:00:00.000001": 86_400.000001,
    }
    assert_maps(
        spark, lambda end: seconds_between(start, end.cast("timestamp_ntz")), expected
    )


def test_map_lookup_returns_default_for_unknown_and_null_keys(spark):
    assert_maps(
        spark, lambda x: map_lookup({"a": 1}, x, default=9), {"a": 1, "A": 9, None: 9}
    )
