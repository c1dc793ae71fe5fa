SELECT if(grouping(commodity) = 1, 'all', 'commodity') AS scope, commodity, count(*) AS amount_count,
    quantile_cont(total_value_usd, 0.25) AS p25, quantile_cont(total_value_usd, 0.5) AS p50,
    quantile_cont(total_value_usd, 0.99) AS p99
FROM ledger
WHERE total_value_usd IS NOT NULL
GROUP BY ROLLUP (commodity)
HAVING grouping(commodity) = 1 OR commodity IS NOT NULL
