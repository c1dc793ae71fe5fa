SELECT vendor_id, window_start, window_start + 7 AS window_end, count(*) AS txn_count,
    coalesce(sum(total_value_usd), 0) AS total_value_usd
FROM (SELECT *, txn_date - unnest(range(7))::INT AS window_start FROM ledger)
WHERE vendor_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY vendor_id, window_start
HAVING count(*) >= 10
