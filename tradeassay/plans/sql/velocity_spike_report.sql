SELECT vendor_id, vendor_country, count(*) AS high_velocity_events, max(pace) AS max_txns_in_7_days
FROM (
    SELECT *, count(*) OVER (PARTITION BY vendor_id ORDER BY txn_date
        RANGE INTERVAL 7 DAYS PRECEDING) AS pace
    FROM ledger WHERE vendor_id IS NOT NULL AND txn_date IS NOT NULL
    QUALIFY pace >= 10
)
GROUP BY ALL
ORDER BY count(*) DESC, vendor_id, vendor_country NULLS LAST
LIMIT 10
