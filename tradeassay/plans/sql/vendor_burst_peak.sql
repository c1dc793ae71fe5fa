SELECT vendor_id, count(*) OVER (PARTITION BY vendor_id) AS dated_count, max_burst,
    txn_date AS burst_start
FROM (
    SELECT *, count(*) OVER (PARTITION BY vendor_id ORDER BY txn_date
        RANGE BETWEEN CURRENT ROW AND INTERVAL 7 DAYS FOLLOWING) AS max_burst
    FROM ledger WHERE vendor_id IS NOT NULL AND txn_date IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY max_burst DESC, txn_date) = 1
