-- uses: detector_results
SELECT * EXCLUDE (is_fraud_ground_truth, terms),
    if(list_count(terms) = 6, round_even(round(list_sum(terms) * 100, 8), 0) / 100, NULL)
        AS suspicion_index,
    if(suspicion_index >= 35, 'Suspicious', 'Non-Suspicious') AS suspicious_label
FROM detector_results
