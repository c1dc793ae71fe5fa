"""Yearly country indicators, governance risk scores, and trade exposure by country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    max_by,
    median,
    size,
    try_divide,
    when,
    zeroifnull,
)

from tradeassay.config import INDICATORS
from tradeassay.functions.columns import sum_columns, all_not_null, flag, total
from tradeassay.scaling.ranking import latest

# Governance scores used in the composite. Higher scores are better, so risk is the negated score.
_GOVERNANCE_SCORES = (
    "control_of_corruption",
    "rule_of_law",
    "regulatory_quality",
    "government_effectiveness",
)
# Scores within this tolerance are ranked as ties.
_SCORE_TOLERANCE = 1e-9


def indicator_panel(
    releases: DataFrame, countries: Sequence[str] = (), years: Sequence[int] = ()
) -> DataFrame:
    """Pivot the latest release of each known indicator into one row per country and year.

    Filter by ``countries`` and ``years`` when they are non-empty.
    """
    for column, allowed_values in (("iso3", countries), ("obs_year", years)):
        if allowed_values:
            releases = releases.filter(col(column).isin(list(allowed_values)))
    indicator_code = col("indicator_code")
    latest_values = (
        max_by("obs_value", when(indicator_code == code, col("released_on"))).alias(
            name
        )
        for code, name in INDICATORS.items()
    )
    return (
        releases.filter(indicator_code.isin(*INDICATORS))
        .groupBy("iso3", "obs_year")
        .agg(*latest_values)
    )


def build_yearly_series(
    releases: DataFrame, indicator: str, country: str, first_year: int, last_year: int
) -> DataFrame:
    """Return a country's latest release of an indicator per year, with nulls for missing years."""
    filtered = releases.filter(
        (col("indicator_code") == indicator) & (col("iso3") == country)
    )
    latest_releases = latest(
        filtered.drop("iso3", "indicator_code"), ["obs_year"], ["released_on"]
    )
    years = releases.sparkSession.range(first_year, last_year + 1, numPartitions=1)
    return years.select(col("id").cast("int").alias("obs_year")).join(
        latest_releases, "obs_year", "left"
    )


def with_governance_risk(panel: DataFrame) -> DataFrame:
    """Add five risk columns and ``composite_risk_score``, the mean of their non-null values.

    The panel has only one row per country and year, so an exact median is cheap.
    """
    openness = col("trade_openness_pct_gdp")
    median_openness = panel.select(median(openness)).scalar()
    risks = {f"{name}_risk": -col(name) for name in _GOVERNANCE_SCORES}
    risks["trade_concentration_risk"] = try_divide(
        F.abs(openness - median_openness), median_openness
    )
    non_null_count = sum_columns(flag(col(name).isNotNull()) for name in risks)
    composite = try_divide(
        sum_columns(zeroifnull(name) for name in risks), non_null_count
    )
    return panel.withColumns(risks).withColumn("composite_risk_score", composite)


def rank_countries_by_risk(scored: DataFrame) -> DataFrame:
    """Rank countries by descending risk within each year, with the year-over-year score change."""
    score = col("composite_risk_score")
    year = col("obs_year")
    peer_scores = collect_list(score).over(Window.partitionBy(year))
    higher_risk_count = size(
        F.filter("peers", lambda peer_score: peer_score - score > _SCORE_TOLERANCE)
    )
    prev_year_window = Window.partitionBy("iso3").orderBy(year).rangeBetween(-1, -1)
    return scored.withColumns(
        {"peers": peer_scores, "earlier": F.max(score).over(prev_year_window)}
    ).select(
        "iso3",
        year,
        scored.select(median("trade_openness_pct_gdp")).scalar().alias("peer_median"),
        score,
        when(score.isNotNull(), higher_risk_count + 1).alias("risk_rank"),
        (score - col("earlier")).alias("score_change"),
    )


def build_dense_panel(
    releases: DataFrame, countries: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Return ``indicator_panel`` with a row for every given country and year, even without data."""
    grid = releases.sparkSession.range(1, numPartitions=1).select(
        explode(lit(sorted(set(countries))).cast("array<string>")).alias("iso3"),
        explode(lit(sorted(set(years))).cast("array<int>")).alias("obs_year"),
    )
    return grid.join(indicator_panel(releases, countries, years), grid.columns, "left")


def compute_yearly_exposure(
    ledger: DataFrame, countries: DataFrame, risks: DataFrame
) -> DataFrame:
    """Aggregate trade by country and year, with the latest composite risk score as of that year."""
    next_year = lead("obs_year").over(Window.partitionBy("iso3").orderBy("obs_year"))
    scores = risks.filter(col("composite_risk_score").isNotNull()).select(
        col("iso3").alias("scored_iso3"),
        col("obs_year").alias("score_year"),
        next_year.alias("replaced_in"),
        "composite_risk_score",
    )
    year = col("txn_year")
    is_effective = (col("score_year") <= year) & coalesce(
        year < col("replaced_in"), lit(True)
    )
    country_codes = countries.select(
        col("country_name").alias("vendor_country"), "iso3"
    )
    return (
        ledger.filter(all_not_null(["vendor_country", "txn_date"]))
        .groupBy("vendor_country", F.year("txn_date").alias("txn_year"))
        .agg(
            count("*").alias("txn_count"),
            total("total_value_usd").alias("total_value_usd"),
        )
        .join(country_codes, "vendor_country", "left")
        .join(scores, (col("iso3") == col("scored_iso3")) & is_effective, "left")
        .drop("scored_iso3", "replaced_in")
    )
