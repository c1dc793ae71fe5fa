-- uses: traded_bars
SELECT transaction_id, deals.ticker, bar_date AS price_date, close_price * quote_factor AS market_price,
    (unit_price_usd - market_price) / nullif(market_price, 0) AS deviation,
    if(abs(deviation) > 0.08, 1, 0) AS off_market
FROM (FROM ledger LEFT JOIN commodities USING (commodity)) AS deals
ASOF LEFT JOIN traded_bars ON traded_bars.ticker = deals.ticker AND txn_date >= bar_date
