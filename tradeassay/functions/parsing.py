"""Strict parsers for raw input text. Each returns null for malformed input.

Spark's built-in casts and ``from_csv`` are too permissive for ledger data: they accept ``12f`` and
``NaN`` as numbers and ``2024`` as a date, and they silently repair malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    trim,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_DECIMAL = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
_US_DATE = r"\A(\d\d)/(\d\d)/(?!0000)(\d{4})\z"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid date from yyyy-MM-dd, yyyy-MM-dd HH:mm:ss (dropping the time) or MM/dd/yyyy."""
    iso_date = when(text.rlike(_ISO_DATE), substring(text, 1, 10)).when(
        text.rlike(_US_DATE), regexp_replace(text, _US_DATE, "$3-$1-$2")
    )
    return iso_date.try_cast("date")


def split_csv_records(text: Column, num_fields: int) -> Column:
    """Split file contents into CSV records, allowing line breaks inside quoted fields.

    Only well-formed records with exactly ``num_fields`` fields can span lines, so an unmatched
    quote corrupts only its own line.
    """
    terminator = r"(?:\r\n|[\r\n]|\z)"
    field = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
    pattern = rf"(?!\z)((?:{field},){{{num_fields - 1}}}{field}|[^\r\n]*+){terminator}"
    return regexp_extract_all(text, lit(pattern))


def csv_fields(line: Column) -> Column:
    """Split an RFC 4180 record into fields, preserving quotes; null if the quoting is malformed."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CSV_FIELD},)++\z"),
        regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),")),
    )


def field_text(field: Column) -> Column:
    """Unquote a CSV field and trim surrounding spaces."""
    content = field.substr(lit(2), length(field) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unquoted).otherwise(field))
