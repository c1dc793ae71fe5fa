SELECT *, (SELECT count(*) FROM ledger) AS total_rows
FROM (
    SELECT 'missing' AS check_name, name AS column_name, value AS failed_rows
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (is_fraud_ground_truth))) AS '\0' FROM ledger
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'not_positive', name, value
    FROM (UNPIVOT (
        SELECT count(CASE WHEN COLUMNS('.*(_mt|_price|_usd)$') <= 0 THEN 1 END) AS '\0' FROM ledger
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'outside_domain', 'payment_method', count(*)
    FROM ledger WHERE payment_method NOT IN ('Wire', 'Letter_of_Credit', 'Open_Account')
    UNION ALL
    SELECT 'duplicate_key', 'transaction_id', count(*) - count(DISTINCT transaction_id) FROM ledger
    UNION ALL
    SELECT 'double_booked', 'all', (SELECT count(*) FROM ledger) - count(*)
    FROM (SELECT DISTINCT * EXCLUDE (transaction_id, is_fraud_ground_truth) FROM ledger)
)
