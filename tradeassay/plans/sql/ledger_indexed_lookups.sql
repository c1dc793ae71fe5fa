SELECT * EXCLUDE (is_fraud_ground_truth)
FROM (
    SELECT 'vendor' AS lookup, * FROM ledger WHERE vendor_id = 'V00000006'
    UNION ALL SELECT 'date', * FROM ledger WHERE txn_date BETWEEN '2023-03-01' AND '2023-03-31'
    UNION ALL SELECT 'country', * FROM ledger WHERE vendor_country = 'Russia'
    UNION ALL SELECT 'commodity', * FROM ledger WHERE commodity = 'Nickel'
)
