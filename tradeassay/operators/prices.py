"""Trends, volatility and market reference prices computed from daily futures bars.

``deduplicate_bars`` leaves one row per ticker and trading day, which bounds every window partition.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    date_format,
    date_sub,
    explode,
    lag,
    lead,
    least,
    max_by,
    sequence,
    stddev_samp,
    try_divide,
    unix_date,
    when,
)

from tradeassay.functions.columns import explode_records, flag, truncate_to_month
from tradeassay.scaling.ranking import latest, get_top_n_per_group
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import materialize

_TRADING_DAYS_PER_YEAR = 252


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the most recently fetched bar for each ticker and day."""
    return latest(raw_bars, ["ticker", "bar_date"], ["fetched_at"]).drop("fetched_at")


def get_traded_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the deduplicated bars with a positive close price."""
    return deduplicate_bars(raw_bars).filter(col("close_price") > 0)


def filter_recent_bars(bars: DataFrame, months: int) -> DataFrame:
    """Keep the bars within ``months`` calendar months of each ticker's latest bar."""
    cutoff = add_months(F.max("bar_date").over(Window.partitionBy("ticker")), -months)
    return (
        bars.withColumn("_recent", col("bar_date") > cutoff)
        .filter("_recent")
        .drop("_recent")
    )


def join_commodity_bars(bars: DataFrame, commodities: DataFrame) -> DataFrame:
    """Join commodities to bars on ticker, leaving prices in the ticker's quote unit."""
    value_cols = [name for name in bars.columns if name not in ("ticker", "bar_date")]
    joined = commodities.select("commodity", "ticker").join(bars, "ticker")
    return joined.select("commodity", "bar_date", "ticker", *value_cols)


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the ticker's previous bar, regardless of date gaps."""
    prev_close = lag("close_price").over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    return bars.withColumn("daily_return", col("close_price") / prev_close - 1)


def bar_aggregates() -> list[Column]:
    """Return date range, close price and annualised volatility aggregates over ``with_returns``."""
    return [
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        max_by("close_price", "bar_date").alias("latest_close"),
        (stddev_samp("daily_return") * math.sqrt(_TRADING_DAYS_PER_YEAR)).alias(
            "volatility"
        ),
    ]


def compute_volatility_by_ticker(bars: DataFrame) -> DataFrame:
    """Compute the bar count and ``bar_aggregates`` per ticker from ``get_traded_bars`` output."""
    bar_count = F.count("*").alias("bar_count")
    return with_returns(bars).groupBy("ticker").agg(bar_count, *bar_aggregates())


def get_head_tail_bars(bars: DataFrame, count: int = 3) -> DataFrame:
    """Return each ticker's first and last ``count`` bars, with ``place`` ranked from each end."""
    day = unix_date("bar_date")
    sides = explode_records(
        [{"side": "first", "depth": day}, {"side": "last", "depth": -day}]
    )
    ranked = get_top_n_per_group(
        bars.select("*", sides), ["ticker", "side"], ["depth"], count, "place"
    )
    price_cols = ("open_price", "high_price", "low_price", "close_price")
    return ranked.select(
        "ticker", "side", "place", "bar_date", *price_cols, "traded_volume"
    )


def compute_monthly_trend(bars: DataFrame) -> DataFrame:
    """Compute monthly close statistics per ticker and the month-over-month change in last close."""
    monthly = bars.groupBy(
        "ticker", truncate_to_month("bar_date").alias("bar_month")
    ).agg(
        F.count("*").alias("bar_count"),
        avg("close_price").alias("avg_close"),
        F.min("close_price").alias("min_close"),
        F.max("close_price").alias("max_close"),
        max_by("close_price", "bar_date").alias("last_close"),
    )
    ticker_window = Window.partitionBy("ticker").orderBy("bar_month")
    is_consecutive = lag("bar_month").over(ticker_window) == add_months("bar_month", -1)
    change = col("last_close") / lag("last_close").over(ticker_window) - 1
    return monthly.withColumn("change_pct", when(is_consecutive, 100 * change))


def compute_yearly_market_prices(bars: DataFrame, commodities: DataFrame) -> DataFrame:
    """Compute the mean close in USD per tonne for each product code and year."""
    year = date_format("bar_date", "yyyy").alias("ref_period")
    yearly_means = bars.groupBy("ticker", year).agg(
        avg("close_price").alias("mean_close")
    )
    return yearly_means.join(commodities, "ticker").select(
        col("hs_code").alias("cmd_code"),
        "ref_period",
        (col("mean_close") * col("quote_factor")).alias("market_price"),
    )


def compare_invoices_to_market(
    ledger: DataFrame, bars: DataFrame, commodities: DataFrame, tolerance: float = 0.08
) -> DataFrame:
    """Compare each invoiced price with the latest close on or before the transaction date.

    Closes are forward-filled to a daily calendar, and lookup dates are capped at the ticker's last
    bar date. This turns the as-of join into an equi-join and avoids sorting the ledger.
    """
    next_bar_date = lead("bar_date").over(
        Window.partitionBy("ticker").orderBy("bar_date")
    )
    daily_closes = materialize(
        bars.withColumn(
            "until", coalesce(date_sub(next_bar_date, 1), "bar_date")
        ).select(
            "ticker",
            explode(sequence("bar_date", "until")).alias("day"),
            col("bar_date").alias("price_date"),
            "close_price",
        )
    )
    last_dates = daily_closes.frame.groupBy("ticker").agg(
        F.max("day").alias("last_day")
    )
    ticker_lookup = commodities.drop("hs_code").join(last_dates, "ticker", "left")

    lookup_date = when(col("txn_date").isNotNull(), least("txn_date", "last_day"))
    market_price = col("close_price") * col("quote_factor")
    deviation = try_divide(col("unit_price_usd") - market_price, market_price)
    return (
        ledger.transform(attach, ticker_lookup, ["commodity"])
        .withColumn("day", lookup_date)
        .transform(attach, daily_closes, ["ticker", "day"])
        .select(
            "transaction_id",
            "ticker",
            "price_date",
            market_price.alias("market_price"),
            deviation.alias("deviation"),
            flag(F.abs(deviation) > tolerance).alias("off_market"),
        )
    )
