-- uses: traded_bars
SELECT ticker, count(*) AS bar_count, min(bar_date) AS first_date, max(bar_date) AS last_date,
    min(close_price) AS min_close, max(close_price) AS max_close,
    arg_max(close_price, bar_date) AS latest_close, stddev_samp(change) * sqrt(252) AS volatility
FROM (
    SELECT *, close_price / lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) - 1 AS change
    FROM traded_bars
)
GROUP BY ticker
