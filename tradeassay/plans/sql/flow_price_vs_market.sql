-- uses: current_flows, traded_bars
WITH market AS (
    SELECT hs_code AS cmd_code, year(bar_date)::VARCHAR AS ref_period,
        avg(close_price * quote_factor) AS market_price
    FROM traded_bars JOIN commodities USING (ticker) GROUP BY ALL
), declared AS (
    SELECT reporter_code, partner_code, flow_code, cmd_code, ref_period, count(*) AS record_count,
        1000 * sum(value_usd) / sum(quantity_kg) AS declared_price
    FROM current_flows
    WHERE value_usd > 0 AND quantity_kg > 0
        AND reporter_code || partner_code || flow_code || cmd_code || ref_period IS NOT NULL
    GROUP BY ALL
)
SELECT declared.*, market_price, declared_price / nullif(market_price, 0) AS price_ratio
FROM declared LEFT JOIN market USING (cmd_code, ref_period)
