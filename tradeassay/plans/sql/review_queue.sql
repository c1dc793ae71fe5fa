-- uses: score_ledger
SELECT date_trunc('month', txn_date)::DATE AS txn_month,
    row_number() OVER (PARTITION BY txn_month ORDER BY suspicion_index DESC, transaction_id)::INT
        AS queue_rank,
    transaction_id, vendor_id, total_value_usd, suspicion_index,
    ['jurisdiction', 'pricing', 'benford', 'smurfing', 'velocity', 'statistical'][
        list_position(points, list_max(points))] AS main_driver
FROM score_ledger
JOIN (SELECT transaction_id, [round(t, 6) FOR t IN terms] AS points FROM detector_results)
    USING (transaction_id)
WHERE suspicious_label = 'Suspicious' AND txn_date IS NOT NULL
QUALIFY queue_rank <= 20
