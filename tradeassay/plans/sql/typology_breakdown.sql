-- uses: fraud_rule_hits
SELECT coalesce(nullif(concat_ws(' + ', if(price, 'Over-Invoicing', NULL),
        if(structuring, 'Structuring', NULL), if(country, 'Sanction Violation', NULL)), ''),
        'Complex ML Anomaly') AS fraud_type,
    count(*) AS txn_count, coalesce(sum(total_value_usd), 0) AS total_value_usd
FROM fraud_rule_hits
WHERE is_fraud_ground_truth = 1 OR is_fraud_ground_truth IS NULL AND (price OR structuring OR country)
GROUP BY ALL
