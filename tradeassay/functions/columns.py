"""General-purpose expressions with explicit behaviour for nulls, zero divisors and rounding."""

import datetime as dt
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    expr,
    greatest,
    inline,
    least,
    lit,
    rint,
    struct,
    trunc,
    try_divide,
    when,
)

# Sum amounts in this type whenever the total is compared with a threshold, so that the outcome
# does not depend on summation order.
AMOUNT_DECIMAL_TYPE = "decimal(38,10)"
# The sum of a trillion amounts below this threshold still fits in AMOUNT_DECIMAL_TYPE.
_OVERFLOW_THRESHOLD = 1e16


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any special characters."""
    return col("`" + name.replace("`", "``") + "`")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(operator.add, columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Return whether all the named columns are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in names))


def holds(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def total(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def decimal_amount(amount: Column) -> Column:
    """Cast the amount to ``AMOUNT_DECIMAL_TYPE``, using 0 if it is null or could overflow a sum."""
    return (
        when(F.abs(amount) < _OVERFLOW_THRESHOLD, amount)
        .otherwise(0.0)
        .cast(AMOUNT_DECIMAL_TYPE)
    )


def overflow_amount(amount: Column) -> Column:
    """Return the amount if it is too large for ``decimal_amount``, otherwise 0.

    Summing these separately prevents a mistyped exponent from overflowing the decimal total.
    """
    return when(F.abs(amount) >= _OVERFLOW_THRESHOLD, amount).otherwise(0.0)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp the value to ``[low, high]``, replacing null with ``low``."""
    return least(greatest(value, lit(low)), lit(high))


def round_half_even(value: Column, digits: int) -> Column:
    """Round half to even in double arithmetic, which is far cheaper per row than ``bround``.

    Rounding to 10 decimals first makes ties round consistently regardless of summation order.
    """
    return rint(rint(value * 1e10) / 10.0 ** (10 - digits)) / 10.0**digits


def to_cents(amount: Column) -> Column:
    """Round to 2 decimals, half away from zero, allowing for floating-point summation error."""
    return F.round(F.round(amount, 8), 2)


def date_literal(date: dt.date) -> Column:
    """Build a date literal. ``lit`` rejects years before 1000, which occur in mistyped records."""
    return lit(date.isoformat()).cast("date")


def truncate_to_month(date: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date, "month")


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return expr(f"INTERVAL {int(hours)} HOURS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return fractional seconds between ``timestamp_ntz`` values, in any session time zone."""
    return (end - start).cast("decimal(18,6)").cast("double")


def map_lookup(mapping: Mapping, *keys: Column, default: object) -> Column:
    """Look up one or more key columns in a Python mapping without a join."""
    branches = []
    for mapping_key, value in mapping.items():
        key_parts = mapping_key if isinstance(mapping_key, tuple) else (mapping_key,)
        is_match = reduce(
            operator.and_,
            (key == part for key, part in zip(keys, key_parts, strict=True)),
        )
        branches.append(when(is_match, value))
    return coalesce(*branches, lit(default))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive expression in a generator, for use in ``select`` or ``withColumn``.

    Predicate pushdown inlines a projected expression everywhere the filter references it, which
    repeats the computation. Spark does not inline the output of a generator.
    """
    return explode_outer(array(value))


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Record values are columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
