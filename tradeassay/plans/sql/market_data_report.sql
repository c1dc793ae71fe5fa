-- uses: traded_bars, trade_flow_extract
WITH copper AS (
    SELECT * FROM traded_bars SEMI JOIN (FROM commodities WHERE commodity = 'Copper') USING (ticker)
    QUALIFY bar_date > max(bar_date) OVER () - INTERVAL 2 YEARS
)
SELECT 'Copper' AS commodity, (SELECT ticker FROM commodities WHERE commodity = 'Copper') AS ticker,
    count(*) AS price_records, min(bar_date) AS first_date, max(bar_date) AS last_date,
    min(close_price) AS min_close, max(close_price) AS max_close,
    arg_max(close_price, bar_date) AS latest_close, stddev_samp(change) * sqrt(252) AS volatility,
    (SELECT count(*) FROM trade_flow_extract) AS trade_records,
    (SELECT coalesce(sum(value_usd), 0) FROM trade_flow_extract) AS total_trade_value,
    (SELECT count(DISTINCT reporter) FROM trade_flow_extract) AS reporter_count
FROM (SELECT *, close_price / lag(close_price) OVER (ORDER BY bar_date) - 1 AS change FROM copper)
