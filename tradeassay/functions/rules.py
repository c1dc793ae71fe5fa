"""Row-level rules for the ledger. A rule evaluates to null if a required input is null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, pmod, try_divide, when

from tradeassay.config import NOT_SUSPICIOUS, SUSPICIOUS, FraudRules, ScreeningConfig
from tradeassay.functions.columns import any_of, holds, map_lookup

# Maps each fraud rule to its typology, in output order.
TYPOLOGIES = {
    "price": "Over-Invoicing",
    "structuring": "Structuring",
    "country": "Sanction Violation",
}
UNEXPLAINED_TYPOLOGY = "Complex ML Anomaly"


def country_in(countries: Sequence[str]) -> Column:
    """Check whether the vendor's country exactly matches one of ``countries``."""
    return col("vendor_country").isin(list(countries))


def country_mentions(keyword: str) -> Column:
    """Check whether the vendor's country contains ``keyword``, ignoring ASCII case."""
    return col("vendor_country").rlike(f"(?i){re.escape(keyword)}")


def jurisdiction_risk(config: ScreeningConfig) -> Column:
    """Look up the risk score of the vendor's country, from 0 to 1."""
    return map_lookup(
        config.risk, col("vendor_country"), default=float(config.unknown_risk)
    )


def price_deviation() -> Column:
    """Return the absolute price deviation as a fraction of the spot price, or null if spot is zero."""
    spot_price = col("market_spot_price")
    return try_divide(F.abs(col("unit_price_usd") - spot_price), spot_price)


def amount_within(band: tuple[float, float]) -> Column:
    """Check whether the invoice amount is within ``band``, inclusive."""
    return col("total_value_usd").between(*band)


def is_multiple_of(amount: Column, unit: float) -> Column:
    """Check whether ``amount`` is an integer multiple of ``unit``, including zero and negatives."""
    return amount % unit == 0


def is_just_under_limit(
    amount: Column, limits: Sequence[float], band: tuple[float, float]
) -> Column:
    """Check whether ``amount`` modulo any limit, as a fraction of that limit, is within ``band``."""
    return any_of((pmod(amount, lit(limit)) / limit).between(*band) for limit in limits)


def fraud_rules(rules: FraudRules) -> dict[str, Column]:
    """Return the three fraud rule conditions by name, with null results treated as false."""
    max_price = rules.over_invoicing_ratio * col("market_spot_price")
    return {
        "price": holds(col("unit_price_usd") > max_price),
        "structuring": holds(amount_within(rules.structuring_band)),
        "country": holds(country_in(rules.sanctioned)),
    }


def any_fraud_rule(rules: FraudRules) -> Column:
    """Check whether at least one of the three fraud rules matches."""
    return any_of(fraud_rules(rules).values())


def typology(rules: FraudRules) -> Column:
    """Return all typologies that a fraudulent row matches, joined by `` + ``."""
    matches = fraud_rules(rules)
    names = concat_ws(
        " + ", *(when(matches[rule], name) for rule, name in TYPOLOGIES.items())
    )
    return when(any_of(matches.values()), names).otherwise(UNEXPLAINED_TYPOLOGY)


def suspicion_label(is_suspicious: Column) -> Column:
    """Convert a boolean flag to its label, treating null as not suspicious."""
    return when(is_suspicious, SUSPICIOUS).otherwise(NOT_SUSPICIOUS)
