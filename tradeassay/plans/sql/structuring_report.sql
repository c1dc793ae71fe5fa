SELECT vendor_id, vendor_country, count(*) AS structured_txn_count,
    round(sum(total_value_usd)::DECIMAL(38, 8), 2)::DOUBLE AS total_structured_usd,
    min(txn_date) AS first_txn_date, max(txn_date) AS last_txn_date
FROM ledger
WHERE vendor_id IS NOT NULL AND total_value_usd BETWEEN 8000 AND 9999
GROUP BY ALL
HAVING count(*) >= 3
ORDER BY count(*) DESC, vendor_id, vendor_country NULLS LAST
LIMIT 10
