"""Star schema export and dashboard measures.

Plans that need scores compute them unless ``scored_path`` points to a saved scored ledger.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeassay.operators import star
from tradeassay.plans.outputs import Outputs, collect_summary, collect_rows
from tradeassay.plans.scoring import SCORED_LEDGER, load_or_score_ledger
from tradeassay.scaling.staging import written
from tradeassay.session import run_concurrently
from tradeassay.sources.files import is_write_complete, read_table


def star_schema_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scored_path: str | None = None,
) -> DataFrame:
    """Export the scored ledger as CSV: a fact table and vendor, commodity and country dimensions.

    Reuses a fully written scored ledger at ``scored_path``, or one that ``score_ledger`` saved in
    ``output_dir``. Otherwise the ledger is scored once and staged in the shared directory, and all
    tables are derived from that copy. Returns the fact table.
    """
    writer = Outputs(spark, "star_schema_export", output_dir)
    resolved_path = scored_path or writer.path(SCORED_LEDGER)
    if is_write_complete(spark, resolved_path):
        scored_df = spark.read.parquet(resolved_path)
    else:
        scored_df = written(
            load_or_score_ledger(spark, data_dir, None).select(
                *star.FACT_SOURCE_COLUMNS
            )
        )
    tables = star.build_star_tables(scored_df)
    export_star(spark, tables, writer.folder)
    return tables["fact"]


def export_star(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Export the ``build_star_tables`` output and report dashboard measures from the export."""
    writer = Outputs(spark, "star_schema_export", output_dir)
    export_tasks = (partial(writer.csv, name, df) for name, df in tables.items())
    exported_tables = dict(
        zip(tables, run_concurrently(spark, *export_tasks), strict=True)
    )
    overview = star.build_dashboard_overview(
        exported_tables["fact"], exported_tables["dim_vendor"]
    )
    totals, top_countries, _ = run_concurrently(
        spark,
        lambda: collect_summary(overview.measures),
        lambda: collect_rows(overview.top_countries),
        lambda: writer.csv("commodity_values", overview.commodity_values),
    )
    writer.report(
        totals=totals,
        top_countries=top_countries,
        commodity_values=writer.path("commodity_values"),
    )


def dim_vendor(
    spark: SparkSession, data_dir: str, *, scored_path: str | None = None
) -> DataFrame:
    """Build the vendor dimension: totals, mean suspicion index and risk category."""
    fact_df = _load_fact_table(spark, data_dir, scored_path)
    transactions_df = fact_df if scored_path else read_table(spark, data_dir, "ledger")
    return star.build_vendor_dimension(fact_df, transactions_df)


def dim_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the commodity dimension: traded volume, value and mean prices."""
    return star.build_commodity_dimension(read_table(spark, data_dir, "ledger"))


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension: transaction count, value and sanctions status."""
    return star.build_country_dimension(read_table(spark, data_dir, "ledger"))


def dashboard_measures(
    spark: SparkSession, data_dir: str, *, scored_path: str | None = None
) -> DataFrame:
    """Compute the eight headline measures of total and suspicious trade."""
    return star.compute_headline_measures(
        _load_fact_table(spark, data_dir, scored_path)
    )


def dashboard_slices(
    spark: SparkSession, data_dir: str, *, scored_path: str | None = None
) -> DataFrame:
    """Compute the eight measures for every combination of country, commodity and month filters.

    Dashboards can look up any selection in this cube instead of scanning the fact table.
    """
    return star.build_measure_cube(_load_fact_table(spark, data_dir, scored_path))


def star_join_report(
    spark: SparkSession, data_dir: str, *, scored_path: str | None = None
) -> DataFrame:
    """Aggregate trade by vendor risk category, sanctions status and commodity."""
    fact_df = _load_fact_table(spark, data_dir, scored_path)
    transactions_df = fact_df if scored_path else read_table(spark, data_dir, "ledger")
    return star.compute_risk_breakdown(
        fact_df,
        star.build_country_dimension(transactions_df),
        star.build_commodity_dimension(transactions_df),
    )


def top_country_share(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Rank the top ``count`` countries by traded value, with their share of the total."""
    return star.top_countries(read_table(spark, data_dir, "ledger"), count)


def commodity_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commodity's traded value and its share of the total."""
    return star.compute_value_shares(read_table(spark, data_dir, "ledger"), "commodity")


def _load_fact_table(
    spark: SparkSession, data_dir: str, scored_path: str | None
) -> DataFrame:
    return star.build_fact_table(load_or_score_ledger(spark, data_dir, scored_path))
