SELECT vendor_id, vendor_country, count(*) AS spike_events, count(DISTINCT txn_date) AS spike_days,
    max(pace) AS max_txns_in_day
FROM (
    SELECT *, count(*) OVER (PARTITION BY vendor_id, txn_date) AS pace
    FROM ledger WHERE vendor_id IS NOT NULL AND txn_date IS NOT NULL
    QUALIFY pace >= 10
)
GROUP BY ALL
ORDER BY count(*) DESC, vendor_id, vendor_country NULLS LAST
LIMIT 10
