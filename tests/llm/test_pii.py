"""Test anchor-based PII detection against regexes and on extra PII kinds. All data is synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table
from tests.support import rows
from tradeassay.llm import pii


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def passes_luhn(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda x: 13 <= len(extract_digits(x)) <= 19 and passes_luhn(x),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"aZ@.+- ()01é𝄞İ",
    "255",
    "256",
    "1.2.",
    "x.y",
    "+1",
    "555 0100",
    "4111111111111111",
]


def find_spans_with_regex(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def extract_pii_values(text):
    return [
        (kind, text[start:end])
        for kind, start, end in pii.find_pii_spans(pa.array([text]))[0]
    ]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_kinds_match_reference_regexes(text):
    (spans,) = pii.find_pii_spans(pa.array([text]))
    assert [
        span for span in spans if span.kind in pii.BASE_KINDS
    ] == find_spans_with_regex(text)
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to Jo.Doe+x@mail.example.org.",
            [("email", "Jo.Doe+x@mail.example.org")],
        ),
        ("a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.2.3.4", []),
        ("4111 1111-1111 1111", [("card", "4111 1111-1111 1111")]),
        ("4111111111111112", []),
        (
            "10.0.0.218 4111111111111111",
            [("ip", "10.0.0.218"), ("listed_card", "4" + "1" * 15)],
        ),
        ("+1 (202) 555-0100 20240101", [("listed_phone", "+1 (202) 555-0100")]),
        ("Tel.: (202) 555-0100, then", [("local_phone", "(202) 555-0100")]),
        ("hotel 2025550100", []),
        ("ftp://jo:pw@host/", [("login", "jo:pw")]),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 today",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN: NO9386011117947", [("iban", "NO9386011117947")]),
        ("IBAN GB83 WEST 1234 5698 7654 32", []),
        ("Account no. 12-345678 is closed", [("account", "12-345678")]),
        ("an account of 1848", []),
        ('ACCESS_TOKEN = "madeupvalue"', [("secret", "madeupvalue")]),
        ("the secret: patience", []),
        (
            "Address: 12 Old Mill Road, Exampleton",
            [("street_address", "12 Old Mill Road")],
        ),
        ("we address 12 open questions", []),
    ],
)
def test_span_boundaries_and_validation(text, expected):
    assert extract_pii_values(text) == expected


@pytest.mark.parametrize(
    "unit", ["a", "a@", "1", "1..", "+1", "token=", "iban ", "account-", "://"]
)
def test_adversarial_text_takes_linear_time(unit):
    assert ("email", "jo@example.org") in extract_pii_values(
        unit * 30_000 + "; jo@example.org"
    )


def test_preserves_row_order_and_masks_only_detected_spans(spark):
    long_text = "𝄞 " * 400_000
    texts = [
        None,
        "",
        "Clean.",
        "From +1 10.20.30.40 or Jo@example.org!",
        long_text + "10.0.0.1",
    ]
    docs = table(spark, "documents", [(None, text) for text in texts * 2])
    actual = rows(pii.detect_pii(docs))
    spans = [[tuple(span.values()) for span in row["spans"]] for row in actual]
    assert spans == [find_spans_with_regex(text) for text in texts * 2]
    assert sorted(actual[0]) == sorted(docs.columns)
    masked = [text for (text,) in docs.select(pii.masked_text()).collect()]
    assert (
        masked == [None, None, None, "From [PHONE] or [EMAIL]!", long_text + "[IP]"] * 2
    )
