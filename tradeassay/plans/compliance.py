"""Compliance monitoring reports and the compliance flag view."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit

from tradeassay.config import SANCTIONED_COUNTRIES, MonitoringConfig
from tradeassay.operators import monitoring, quality
from tradeassay.plans.outputs import Outputs
from tradeassay.session import run_concurrently
from tradeassay.sources.files import read_table
from tradeassay.sources.schemas import DEAL_COLUMNS

# Temp view names for querying the saved transactions and their flags from SQL.
TRANSACTIONS_VIEW = "transactions"
FLAG_VIEW = "compliance_flags"


def compliance_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Save valid transactions, write the four reports from them and register the flag view.

    Rows with a missing value or a duplicate ID go to ``quarantine``. Returns one row of totals.
    """
    ledger_df = read_table(spark, data_dir, "ledger").select(*DEAL_COLUMNS)
    writer = Outputs(spark, "compliance_reports_run", output_dir)
    observations: dict[str, Observation] = {}

    def observe_row_count(name: str, df: DataFrame) -> DataFrame:
        return df.observe(
            observations.setdefault(name, Observation()), count("*").alias("rows")
        )

    checked_df = quality.with_violation(ledger_df)
    is_valid = col("violation").isNull()
    valid_df = observe_row_count(
        "rows_loaded", checked_df.filter(is_valid).drop("violation")
    )
    rejected_df = observe_row_count("rows_rejected", checked_df.filter(~is_valid))
    transactions_df, _ = run_concurrently(
        spark,
        partial(writer.table, "transactions", valid_df),
        partial(writer.table, "quarantine", rejected_df),
    )
    transactions_df.createOrReplaceTempView(TRANSACTIONS_VIEW)

    reports = {
        "sanction_report": monitoring.compute_sanction_exposure(
            transactions_df, settings
        ),
        "structuring_report": monitoring.find_structuring_vendors(
            transactions_df, settings
        ),
        "price_report": monitoring.summarise_price_deviations(
            transactions_df, settings
        ),
        "velocity_report": monitoring.find_velocity_spikes(transactions_df, settings),
    }
    run_concurrently(
        spark,
        *(
            partial(writer.csv, name, observe_row_count(f"{name}_rows", report_df))
            for name, report_df in reports.items()
        ),
    )
    count_cols = [
        lit(observation.get["rows"]).cast("bigint").alias(name)
        for name, observation in observations.items()
    ]
    return monitoring.count_flags(_publish_flags(transactions_df, settings)).select(
        *count_cols, "*"
    )


def sanction_exposure_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Report transaction count and value per sanctioned or proxy country.

    Any country name containing the proxy keyword matches, so new proxies need no list update.
    """
    return monitoring.compute_sanction_exposure(
        read_table(spark, data_dir, "ledger"), settings
    )


def sanction_spelling_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    sanctioned: tuple[str, ...] = SANCTIONED_COUNTRIES,
) -> DataFrame:
    """Report trade that sanctions screening misses because of country spelling variants.

    Screening uses exact matching, so trailing whitespace or different casing causes a missed match.
    """
    return monitoring.find_misspelt_sanctioned_countries(
        read_table(spark, data_dir, "ledger"), sanctioned
    )


def structuring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """List the ten vendors with the most transactions just under the reporting threshold.

    Banks report payments of 10,000 or more, so repeated amounts just below suggest split invoices.
    """
    return monitoring.find_structuring_vendors(
        read_table(spark, data_dir, "ledger"), settings
    )


def price_deviation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Report the deviation of invoiced prices from spot prices per commodity.

    Over- and under-invoicing move value across borders through apparently legitimate trades.
    """
    return monitoring.summarise_price_deviations(
        read_table(spark, data_dir, "ledger"), settings
    )


def velocity_spike_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """List the ten vendors that most often reach ten transactions within seven days.

    Counts use a per-vendor rolling window from seven days before each transaction through its date.
    """
    return monitoring.find_velocity_spikes(
        read_table(spark, data_dir, "ledger"), settings
    )


def same_day_spike_report(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """List the ten vendors that most often book ten or more transactions on a single day.

    A high same-day count is the clearest sign that a large transaction was split.
    """
    return monitoring.find_same_day_spikes(
        read_table(spark, data_dir, "ledger"), settings
    )


def compliance_flag_view(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Register and return the ``compliance_flags`` view of all transactions and their three flags.

    The flags mark sanction proxies, amounts just under the reporting threshold and large deviations
    from the spot price.
    """
    return _publish_flags(read_table(spark, data_dir, "ledger"), settings)


def compliance_flag_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: MonitoringConfig = MonitoringConfig(),
) -> DataFrame:
    """Count transactions per compliance flag across the full ledger, including incomplete rows."""
    ledger_df = read_table(spark, data_dir, "ledger")
    return monitoring.count_flags(monitoring.compliance_flags(ledger_df, settings))


def _publish_flags(transactions_df: DataFrame, settings: MonitoringConfig) -> DataFrame:
    monitoring.compliance_flags(transactions_df, settings).createOrReplaceTempView(
        FLAG_VIEW
    )
    return transactions_df.sparkSession.table(FLAG_VIEW)
