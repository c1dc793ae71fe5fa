"""Detect and mask personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick pass finds candidate anchors: at-signs, digits, URL schemes and keywords. The
parser for each anchor type then determines the span boundaries and validates the contents. Rows are
processed independently, so no shuffle is required.
"""

import string
from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tradeassay.llm import pii_parsers as parsers
from tradeassay.llm.batches import apply_arrow_udf, sanitised_text
from tradeassay.llm.pii_parsers import Span

# Base kinds are recognised by format alone; the remaining kinds need surrounding context.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "account",
    "iban",
    "listed_card",
    "listed_phone",
    "local_phone",
    "login",
    "secret",
    "street_address",
)

# The anchors that trigger each parser. Keyword anchors match whole words only.
_PARSER_ANCHORS = (
    (parsers.email, ["@"]),
    (parsers.ip_address, [f"{digit}." for digit in string.digits]),
    (parsers.card, list(string.digits)),
    (parsers.phone, [f"+{digit}" for digit in string.digits]),
    (parsers.login, ["://"]),
    (parsers.local_phone, ["tel", "telephone", "phone", "mobile", "fax", "sms"]),
    (parsers.iban, ["iban"]),
    (parsers.account, ["account", "acct", "ssn", "passport", "tax id", "customer id"]),
    (
        parsers.secret,
        ["password", "passwd", "secret", "token", "api key", "api_key", "apikey"],
    ),
    (parsers.street_address, ["address", "lives at", "ship to"]),
)


def detect_pii(docs: DataFrame) -> DataFrame:
    """Add ``spans``: the (kind, start, end) of all PII in ``text``, sorted by ``KINDS`` and start.

    Positions are zero-based code point offsets with exclusive ends. Spans of the same kind never
    overlap; spans of different kinds may. Null or empty texts have no spans. All rows are
    preserved, including duplicates, and an existing ``spans`` column is replaced.
    """
    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return apply_arrow_udf(
        lambda texts: [find_pii_spans(texts)], schema, sanitised_text()
    ).added_to(docs)


def masked_text() -> Column:
    """Return ``text`` with PII replaced by placeholders like ``[EMAIL]``, or null if it has no PII.

    Overlapping spans are merged into one placeholder, named after the first. Only modified texts
    are returned from the Python worker, so use this as ``coalesce(masked_text(), "text")``.
    """
    return apply_arrow_udf(_mask_batch, "text string", sanitised_text())["text"]


def find_pii_spans(texts: pa.Array) -> list[list[Span]]:
    """Return the PII spans for each text in a batch."""
    automaton = ahocorasick.Automaton()
    for parser, anchors in _PARSER_ANCHORS:
        for anchor in anchors:
            automaton.add_word(anchor, (parser, len(anchor), anchor[0].isalpha()))
    automaton.make_automaton()
    return [
        _parse_at_anchors(automaton, text) for text in pc.ascii_lower(texts).to_pylist()
    ]


def _parse_at_anchors(automaton: ahocorasick.Automaton, text: str) -> list[Span]:
    resume_offsets, spans = defaultdict(int), []
    for last_index, (parser, length, is_word) in automaton.iter(text):
        start = last_index + 1 - length
        end = last_index + 1
        if start < resume_offsets[parser]:
            continue
        if is_word and (
            text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
        ):
            continue
        resume_offsets[parser], new_spans = parser(
            text, start, end, resume_offsets[parser]
        )
        spans += new_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _mask_batch(texts: pa.Array) -> list[list[str | None]]:
    texts_with_spans = zip(texts, find_pii_spans(texts), strict=True)
    return [
        [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
    ]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    fragments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            fragments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*fragments, text[cursor:]])
