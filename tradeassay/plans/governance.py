"""Country indicators and governance risk scores for trading partner countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tradeassay.config import INDICATORS, PEER_COUNTRIES
from tradeassay.operators import governance
from tradeassay.plans.outputs import Outputs, collect_rows
from tradeassay.scaling.staging import checkpointed
from tradeassay.session import run_concurrently
from tradeassay.sources.files import read_table

_MAX_REPORT_ROWS = 10


def indicator_panel_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    countries: tuple[str, ...] = (),
    years: tuple[int, ...] = (),
) -> DataFrame:
    """Pivot the long-format indicator feed to one row per country and year with eight indicators.

    Values are revised after publication, so only the latest release is used. An empty
    ``countries`` or ``years`` disables that filter.
    """
    releases = read_table(spark, data_dir, "country_indicators")
    return governance.indicator_panel(releases, countries, years)


def indicator_series(
    spark: SparkSession,
    data_dir: str,
    *,
    indicator: str = "CC.EST",
    country: str = "CHN",
    first_year: int = 2020,
    last_year: int = 2023,
) -> DataFrame:
    """Return one indicator's yearly series for one country, with a row for every year."""
    releases = read_table(spark, data_dir, "country_indicators")
    return governance.build_yearly_series(
        releases, indicator, country, first_year, last_year
    )


def governance_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    countries: tuple[str, ...] = (),
    years: tuple[int, ...] = (),
) -> DataFrame:
    """Score governance risk per country and year, and write the panel with and without scores.

    The report lists the highest-risk rows with a non-null composite score. Filtering by
    ``countries`` or ``years`` also changes the median used as the trade openness baseline.
    """
    writer = Outputs(spark, "governance_risk_scores", output_dir)
    panel = indicator_panel_wide(spark, data_dir, countries=countries, years=years)
    scored = checkpointed(governance.with_governance_risk(panel))
    ranking = (
        scored.select("iso3", "obs_year", "composite_risk_score")
        .filter(col("composite_risk_score").isNotNull())
        .orderBy(desc("composite_risk_score"), "iso3", "obs_year")
    )
    highest_risk_rows, _, _ = run_concurrently(
        spark,
        lambda: collect_rows(ranking.limit(_MAX_REPORT_ROWS)),
        lambda: writer.csv("indicator_panel", scored.select(panel.columns)),
        lambda: writer.csv("risk_scores", scored),
    )
    writer.report(riskiest=highest_risk_rows)
    return scored.drop(*INDICATORS.values())


def governance_peer_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    countries: tuple[str, ...] = PEER_COUNTRIES,
    years: tuple[int, ...] = (2020, 2021, 2022, 2023),
) -> DataFrame:
    """Rank countries by governance risk within a peer group, with year-over-year changes.

    The peer group's panel and scores are written as CSV.
    """
    writer = Outputs(spark, "governance_peer_ranking", output_dir)
    releases = read_table(spark, data_dir, "country_indicators")
    panel = checkpointed(governance.build_dense_panel(releases, countries, years))
    writer.csv("peer_panel", panel)
    ranking = governance.rank_countries_by_risk(governance.with_governance_risk(panel))
    return writer.csv("peer_scores", ranking)


def governance_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's yearly traded value to its most recent governance risk score.

    This measures trade exposure to countries with weak institutions.
    """
    risk_scores = governance.with_governance_risk(indicator_panel_wide(spark, data_dir))
    ledger, countries = (
        read_table(spark, data_dir, name) for name in ("ledger", "countries")
    )
    return governance.compute_yearly_exposure(ledger, countries, risk_scores)
