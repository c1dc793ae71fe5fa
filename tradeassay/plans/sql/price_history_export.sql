-- uses: current_bars
SELECT commodity, bar_date, ticker, open_price, high_price, low_price, close_price, adj_close,
    traded_volume
FROM commodities JOIN current_bars USING (ticker)
QUALIFY bar_date > max(bar_date) OVER (PARTITION BY ticker) - INTERVAL 6 MONTHS
