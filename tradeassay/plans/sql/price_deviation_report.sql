SELECT commodity, count(*) AS txn_count,
    round(avg(unit_price_usd)::DECIMAL(38, 8), 2)::DOUBLE AS avg_unit_price,
    round(avg(market_spot_price)::DECIMAL(38, 8), 2)::DOUBLE AS avg_spot_price,
    round((100 * avg(deviation))::DECIMAL(38, 8), 2)::DOUBLE AS avg_price_dev_pct,
    count(*) FILTER (deviation > 0.15) AS high_deviation_count
FROM (
    SELECT *, abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) AS deviation
    FROM ledger
)
GROUP BY commodity
ORDER BY high_deviation_count DESC, commodity NULLS LAST
