SELECT commodity, coalesce(sum(volume_mt), 0) AS total_volume_mt,
    coalesce(sum(total_value_usd), 0) AS total_value_usd,
    avg(market_spot_price) AS avg_spot_price, avg(unit_price_usd) AS avg_unit_price
FROM ledger
WHERE commodity IS NOT NULL
GROUP BY commodity
