-- uses: ledger_ingest
SELECT delivered.*, booked.is_fraud_ground_truth,
    CASE WHEN booked.transaction_id IS NULL THEN 'inserted'
        WHEN delivered.transaction_id IN (
            SELECT transaction_id
            FROM (FROM ledger_ingest INTERSECT SELECT * EXCLUDE (is_fraud_ground_truth) FROM ledger)
        ) THEN 'unchanged'
        ELSE 'updated'
    END AS change_kind
FROM ledger_ingest AS delivered
LEFT JOIN ledger AS booked ON booked.transaction_id = delivered.transaction_id
UNION ALL
SELECT *, 'unchanged' FROM ledger ANTI JOIN ledger_ingest USING (transaction_id)
