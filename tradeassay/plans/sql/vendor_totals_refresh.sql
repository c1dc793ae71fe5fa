-- uses: ledger_upsert
SELECT vendor_id, count(*) AS txn_count,
    coalesce(sum(total_value_usd), 0) AS total_value_usd,
    coalesce(sum(volume_mt), 0) AS total_volume_mt,
    min(txn_date) AS first_date, max(txn_date) AS last_date
FROM ledger_upsert
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
