"""Deterministic parsers that expand an anchor match into a PII span.

Each parser takes the ASCII-lowercased text, the anchor's ``start`` and ``end`` offsets, and
``floor``, a lower bound that excludes its previous matches. It returns the offset at which matching
can resume and the valid spans found. No parser backtracks, so runtime is linear for any input.
"""

import string
from typing import NamedTuple

_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_SEPARATORS = frozenset(" ().-")
_PHONE_CHARS = _DIGITS | _PHONE_SEPARATORS
_USER_INFO_CHARS = _EMAIL_LOCAL_CHARS | set("~!$&*=:")
_SECRET_CHARS = _EMAIL_LOCAL_CHARS | set("~!$&*=/@#^")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")

# Words allowed between a keyword and its value, and suffixes that end a street name.
_FILLER_WORDS = ("number", "no", "nr", "id")
_STREET_SUFFIXES = "avenue ave boulevard blvd court drive lane place road rd square street st way".split()
_STREET_NAME_WORDS = 5
_IBAN_LENGTHS = range(15, 35)


class Span(NamedTuple):
    """A PII match with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


ParseResult = tuple[int, list[Span]]


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address around "@": a local part and a domain with at least two labels."""
    span_start = _scan_backward(text, start, _EMAIL_LOCAL_CHARS, floor)
    labels = _scan_groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    if span_start == start or len(labels) < 2:
        return floor, []
    return labels[-1].stop, [Span("email", span_start, labels[-1].stop)]


def ip_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address (four octets, 0-255) around a digit followed by a dot."""
    span_start = _scan_backward(text, start, _DIGITS, floor)
    groups = _scan_groups(text, span_start, _DIGITS, ".", most=4)
    if len(groups) < 4:
        return floor, []
    octets = (text[group].lstrip("0") for group in groups)
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return _make_parse_result(Span("ip", span_start, groups[-1].stop), is_valid)


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse digits, spaces and dashes as one card number or a space-separated list of candidates."""
    span_end = _scan_groups(text, start, _DIGITS, " -")[-1].stop
    if _is_valid_card_number(text[start:span_end]):
        return span_end, [Span("card", start, span_end)]
    spans = []
    for candidate in text[start:span_end].split(" "):
        if _is_valid_card_number(candidate):
            spans.append(Span("listed_card", start, start + len(candidate)))
        start += len(candidate) + 1
    return span_end, spans


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a "+"-prefixed phone number of 9 to 15 digits, possibly followed by other numbers."""
    span_end = _scan_backward(
        text, _scan_forward(text, end, _PHONE_CHARS), _PHONE_SEPARATORS, end
    )
    digit_count, pos, spans = 0, start, []
    for group in text[start:span_end].split(" "):
        digit_count += _count_digits(group)
        pos += len(group)
        if 9 <= digit_count <= 15 and group[-1:] in _DIGITS:
            spans = [Span("phone" if pos == span_end else "listed_phone", start, pos)]
        pos += 1
    return span_end, spans


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, without a country code, after a keyword like "tel"."""
    span_start = _find_value_start(text, end)
    span_end = _scan_backward(
        text,
        _scan_forward(text, span_start, _PHONE_CHARS),
        _PHONE_SEPARATORS,
        span_start,
    )
    return _make_parse_result(
        Span("local_phone", span_start, span_end),
        7 <= _count_digits(text[span_start:span_end]) <= 15,
    )


def login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and password between a URL's scheme and host."""
    span_end = _scan_forward(text, end, _USER_INFO_CHARS)
    return _make_parse_result(
        Span("login", end, span_end), span_end > end and text.startswith("@", span_end)
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the longest IBAN after the keyword that passes the mod-97 checksum."""
    span_start, candidate, spans = _find_value_start(text, end), "", []
    for group in _scan_groups(text, span_start, _ALPHANUMERIC, " -", most=9):
        candidate += text[group]
        if (
            len(candidate) in _IBAN_LENGTHS
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        ):
            as_digits = "".join(
                str(int(char, 36)) for char in candidate[4:] + candidate[:4]
            )
            if int(as_digits) % 97 == 1:
                spans = [Span("iban", span_start, group.stop)]
    return span_start, spans


def account(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an identifier with at least six digits after a keyword like "account no."."""
    span_start = _find_value_start(text, end)
    span_end = _scan_forward(text, span_start, _DOMAIN_LABEL_CHARS)
    return _make_parse_result(
        Span("account", span_start, span_end),
        _count_digits(text[span_start:span_end]) >= 6,
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a secret (8+ characters, quoted or containing a digit) after a keyword like "token ="."""
    span_start = _scan_forward(text, end, _KEYWORD_SEPARATORS)
    separators = set(text[end:span_start])
    if separators.isdisjoint(":="):
        return floor, []
    span_end = _scan_backward(
        text, _scan_forward(text, span_start, _SECRET_CHARS), frozenset("."), span_start
    )
    is_prose = text[span_start - 1] not in "\"'" and not _count_digits(
        text[span_start:span_end]
    )
    return _make_parse_result(
        Span("secret", span_start, span_end),
        span_end - span_start >= 8 and not is_prose,
    )


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and street name after a keyword like "address:"."""
    span_start = _find_value_start(text, end)
    if text[span_start : span_start + 1] in _DIGITS:
        for word in _scan_groups(
            text, span_start, _ALPHANUMERIC, " -", most=_STREET_NAME_WORDS + 1
        )[2:]:
            if text[word] in _STREET_SUFFIXES:
                return word.stop, [Span("street_address", span_start, word.stop)]
    return floor, []


def _make_parse_result(span: Span, is_valid: bool) -> ParseResult:
    return span.end, [span] if is_valid else []


def _scan_forward(text: str, pos: int, allowed: frozenset) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset, separators: str, most: int | None = None
) -> list[slice]:
    """Return slices for groups of allowed characters from ``pos``, joined by single separators."""
    groups = []
    while len(groups) != most and (end := _scan_forward(text, pos, allowed)) > pos:
        groups.append(slice(pos, end))
        if end == len(text) or text[end] not in separators:
            break
        pos = end + 1
    return groups


def _find_value_start(text: str, keyword_end: int) -> int:
    pos = _scan_forward(text, keyword_end, _KEYWORD_SEPARATORS)
    word_end = _scan_forward(text, pos, _LETTERS)
    is_filler = (
        text[pos:word_end] in _FILLER_WORDS
        and text[word_end : word_end + 1] in _KEYWORD_SEPARATORS
    )
    return _scan_forward(text, word_end, _KEYWORD_SEPARATORS) if is_filler else pos


def _count_digits(text: str) -> int:
    return sum(char in _DIGITS for char in text)


def _is_valid_card_number(number: str) -> bool:
    """Return whether the number has 13 to 19 digits and passes the Luhn checksum."""
    digits = number.replace(" ", "").replace("-", "")[::-1]
    if not 13 <= len(digits) <= 19:
        return False
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + doubled_sum) % 10 == 0
