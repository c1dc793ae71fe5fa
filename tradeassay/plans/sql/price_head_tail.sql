-- uses: current_bars
SELECT ticker, side, place::INT AS place, bar_date, open_price, high_price, low_price, close_price,
    traded_volume
FROM (
    SELECT *, 'first' AS side, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS place
    FROM current_bars
    UNION ALL
    SELECT *, 'last', row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC) FROM current_bars
)
WHERE place <= 3
