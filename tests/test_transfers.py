"""Boundary tests for the transfer screening rules, using hand-computed expected values."""

from tests.support import by, frame, rows, make_transfer
from tradeassay.config import Structuring
from tradeassay.operators import transfers

MICROSECOND_IN_HOURS = 1 / 3_600e6


def payments(spark, *specs):
    """Build one entity's transfers from (hours, amount) tuples.

    IDs are assigned in order (a, b, c, ...), and the first transfer is duplicated.
    """
    records = [make_transfer(chr(ord("a") + i), *spec) for i, spec in enumerate(specs)]
    return frame(spark, "transfers", records + records[:1])


def test_only_round_amounts_near_threshold_are_flagged(spark):
    amounts = [8_400.0, 8_500.0, 9_550.0, 9_900.0, 10_000.0, 4_900.0, None]
    df = payments(spark, *((0, amount) for amount in amounts))
    for threshold, expected in ((10_000, {8_500, 9_900}), (5_000, {4_900})):
        screened_df = transfers.screen_amounts(df, Structuring(threshold))
        assert by(screened_df.filter("smurfing_flag"), "amount").keys() == expected


def test_24_hour_gap_is_rapid_but_outside_trailing_window(spark):
    df = payments(spark, (0,), (24,), (24, None), (24,), (48 + MICROSECOND_IN_HOURS,))
    rapid_flags = by(transfers.compute_transfer_gaps(df), "transfer_id", "is_rapid")
    assert rapid_flags == {"a": False, "b": True, "c": True, "d": True, "e": False}
    counts = by(transfers.compute_trailing_counts(df), "transfer_id")
    assert [counts[transfer_id]["window_count"] for transfer_id in "abcde"] == [
        1,
        2,
        2,
        2,
        1,
    ]
    assert [counts[transfer_id]["running_count"] for transfer_id in "abcde"] == [
        1,
        1,
        1,
        2,
        1,
    ]


def test_profile_reports_all_four_structuring_flags(spark):
    specs = [(-MICROSECOND_IN_HOURS, 1e6), *[(0, 9_000.0)] * 3, *[(720, 500.0)] * 7]
    (profile,) = rows(transfers.structuring_profiles(payments(spark, *specs)))
    assert (profile["total_amount"], profile["risk_score"]) == (30_500, 100)
    assert profile["flags"] == [
        "Multiple transactions totaling >3x threshold",
        "3 transactions near threshold",
        "Most transactions below threshold",
        "High frequency, low average amount",
    ]


def test_total_equal_to_limit_is_not_flagged(spark):
    amounts = [7_000.1, 7_000.1, 7_000.1, 7_000.1, 1_999.6]
    df = payments(
        spark, (0, 1e12 + 0.37), *((800 + n, x) for n, x in enumerate(amounts))
    )
    last_day = transfers.daily_assessments(df).orderBy("activity_date").tail(1)[0]
    assert (last_day.total_amount, last_day.risk_score) == (30_000, 0)


def test_extreme_amount_is_counted_without_affecting_later_windows(spark):
    daily_df = transfers.daily_assessments(payments(spark, (0, 1e300), (800, 0.1)))
    assert [row["total_amount"] for row in rows(daily_df.orderBy("activity_date"))] == [
        1e300,
        0.1,
    ]


def test_escalates_once_per_episode(spark):
    episodes = [(start + 24 * day, 9_000.0) for start in (0, 2_400) for day in range(6)]
    assessments = rows(
        transfers.daily_assessments(payments(spark, *episodes)).orderBy("activity_date")
    )
    assert [row["risk_score"] for row in assessments] == [0, 0, 40, 40, 70, 90] * 2
    assert [row["escalated"] for row in assessments] == [
        False,
        False,
        False,
        False,
        True,
        False,
    ] * 2


def test_payment_chains_ignore_large_payments(spark):
    chain = [(0, 3_333.33), (12, 50_000.0), (24, 3_333.33), (48, 3_333.34)]
    unlinked = [(72 + MICROSECOND_IN_HOURS, 9_000.0), (90, 10_000.0), (110, 9_000.0)]
    (actual,) = rows(transfers.find_payment_chains(payments(spark, *chain, *unlinked)))
    assert [actual[name] for name in ("first_transfer_id", "transfer_count")] == [
        "a",
        3,
    ]
    assert actual["total_amount"] == 10_000
