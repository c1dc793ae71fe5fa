-- uses: traded_bars
WITH months AS (
    SELECT ticker, date_trunc('month', bar_date)::DATE AS bar_month, count(*) AS bar_count,
        avg(close_price) AS avg_close, min(close_price) AS min_close, max(close_price) AS max_close,
        arg_max(close_price, bar_date) AS last_close
    FROM traded_bars GROUP BY ALL
)
SELECT later.*, 100 * (later.last_close / earlier.last_close - 1) AS change_pct
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.ticker = later.ticker AND earlier.bar_month + INTERVAL 1 MONTH = later.bar_month
