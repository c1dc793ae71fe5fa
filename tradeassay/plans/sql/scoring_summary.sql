-- uses: score_ledger
SELECT count(*) AS txn_count,
    count(*) FILTER (suspicious_label = 'Suspicious') AS suspicious_count,
    count(*) FILTER (suspicious_label = 'Non-Suspicious') AS non_suspicious_count,
    if(txn_count = 0, 0, 100 * suspicious_count / txn_count) AS suspicious_pct,
    avg(suspicion_index) AS mean_index, median(suspicion_index) AS median_index,
    max(suspicion_index) AS max_index,
    count(*) FILTER (ofac_flag = 1) AS ofac_flags,
    count(*) FILTER (price_anomaly = 1) AS price_anomalies,
    count(*) FILTER (benford_anomaly = 1) AS benford_anomalies,
    count(*) FILTER (smurf_anomaly = 1) AS smurf_anomalies,
    count(*) FILTER (velocity_anomaly = 1) AS velocity_anomalies,
    count(*) FILTER (statistical_outlier = 1) AS statistical_outliers
FROM score_ledger
