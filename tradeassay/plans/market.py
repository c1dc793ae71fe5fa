"""Commodity prices: exports, trends, volatility, and invoice-to-market comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by

from tradeassay.functions.columns import any_of, total
from tradeassay.operators import prices
from tradeassay.operators.trade_flows import extract_records
from tradeassay.plans.outputs import Outputs, collect_rows
from tradeassay.plans.trade import COPPER_REQUESTS, FlowRequest, build_request_filters
from tradeassay.scaling.staging import checkpointed, materialize
from tradeassay.session import run_concurrently
from tradeassay.sources.files import read_table


def market_data_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    commodity: str = "Copper",
    year: int = 2023,
    price_months: int = 24,
    requests: tuple[FlowRequest, ...] = COPPER_REQUESTS,
) -> DataFrame:
    """Export a commodity's recent prices and a year's trade records; return a one-row summary."""
    writer = Outputs(spark, "market_data_report", output_dir)
    commodity_lookup = read_table(spark, data_dir, "commodities").filter(
        col("commodity") == commodity
    )

    def export_and_summarise_prices() -> DataFrame:
        commodity_row = commodity_lookup.first()
        ticker = lit(commodity_row and commodity_row.ticker).cast("string")
        raw_bars = read_table(spark, data_dir, "price_bars").filter(
            col("ticker") == ticker
        )
        recent_bars = prices.filter_recent_bars(
            prices.get_traded_bars(raw_bars), price_months
        )
        bars = writer.csv("prices", recent_bars)
        return prices.with_returns(bars).agg(
            ticker.alias("ticker"),
            F.count("*").alias("price_records"),
            *prices.bar_aggregates(),
        )

    def export_and_summarise_trade() -> DataFrame:
        request_filter = any_of(
            build_request_filters(spark, data_dir, commodity, year, requests)
        )
        records = materialize(
            extract_records(read_table(spark, data_dir, "trade_flows"), request_filter)
        )
        writer.extract([commodity, year, "trade_records"], records)
        return records.frame.agg(
            F.count("*").alias("trade_records"),
            total("value_usd").alias("total_trade_value"),
            count_distinct("reporter").alias("reporter_count"),
        )

    price_summary, trade_summary = run_concurrently(
        spark, export_and_summarise_prices, export_and_summarise_trade
    )
    summaries = price_summary.unionByName(trade_summary, allowMissingColumns=True)
    aggregates = (F.max(name).alias(name) for name in summaries.columns)
    return writer.csv(
        "report", summaries.agg(lit(commodity).alias("commodity"), *aggregates)
    )


def price_history_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    months: int = 6,
    commodity: str | None = None,
) -> DataFrame:
    """Export the last ``months`` months of daily bars as CSV, for one commodity or for all.

    The report lists each commodity's date range and latest close, and any without a ticker.
    """
    writer = Outputs(spark, "price_history_export", output_dir)
    commodities = read_table(spark, data_dir, "commodities")
    if commodity is not None:
        commodities = commodities.filter(col("commodity") == commodity)
    deduplicated = prices.deduplicate_bars(read_table(spark, data_dir, "price_bars"))
    bars = checkpointed(
        prices.join_commodity_bars(
            prices.filter_recent_bars(deduplicated, months), commodities
        )
    )
    summary = bars.groupBy("commodity").agg(
        F.count("*").alias("bar_count"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        max_by("close_price", "bar_date").alias("latest_close"),
    )
    summary_rows, missing_ticker_rows, _ = run_concurrently(
        spark,
        lambda: collect_rows(summary),
        lambda: collect_rows(commodities.filter(col("ticker").isNull())),
        lambda: writer.csv("prices", bars, partition_by=["commodity"]),
    )
    writer.report(
        exported=sorted(summary_rows, key=lambda row: row["commodity"]),
        without_ticker=sorted(row["commodity"] for row in missing_ticker_rows),
    )
    return bars


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ticker's price range, latest close and annualised volatility over all its bars.

    Volatility indicates how far a legitimate price can deviate from the last close.
    """
    bars = prices.get_traded_bars(read_table(spark, data_dir, "price_bars"))
    return prices.compute_volatility_by_ticker(bars)


def price_head_tail(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return the first and last ``count`` bars per ticker, to check a download's date range."""
    return prices.get_head_tail_bars(
        prices.deduplicate_bars(read_table(spark, data_dir, "price_bars")), count
    )


def price_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each ticker's closing prices by month, with the month-over-month change."""
    return prices.compute_monthly_trend(
        prices.get_traded_bars(read_table(spark, data_dir, "price_bars"))
    )


def invoice_vs_market(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.08
) -> DataFrame:
    """Compare each invoiced price with the latest market close as of the deal date.

    The ledger's spot price can be falsified along with the invoice; market data is independent.
    """
    return prices.compare_invoices_to_market(
        read_table(spark, data_dir, "ledger"),
        prices.get_traded_bars(read_table(spark, data_dir, "price_bars")),
        read_table(spark, data_dir, "commodities"),
        tolerance,
    )
