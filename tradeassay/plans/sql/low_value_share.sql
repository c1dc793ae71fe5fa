SELECT vendor_id, count(*) AS txn_count, avg(total_value_usd) AS avg_value_usd,
    count(*) FILTER (total_value_usd < mean - 1e-6) AS low_count, low_count / txn_count AS low_share
FROM (SELECT *, avg(total_value_usd) OVER (PARTITION BY vendor_id) AS mean FROM ledger)
WHERE vendor_id IS NOT NULL AND total_value_usd IS NOT NULL
GROUP BY vendor_id
