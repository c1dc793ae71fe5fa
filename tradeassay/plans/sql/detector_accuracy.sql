-- uses: score_ledger
WITH flags AS (
    SELECT is_fraud_ground_truth AS truth,
        [ofac_flag, price_anomaly, benford_anomaly, smurf_anomaly, velocity_anomaly,
            statistical_outlier, if(suspicious_label = 'Suspicious', 1, 0)] AS raised
    FROM score_ledger JOIN ledger USING (transaction_id)
), verdicts AS (
    SELECT detector, truth, raised[place] = 1 AS hit
    FROM (
        VALUES ('jurisdiction', 1), ('pricing', 2), ('benford', 3), ('smurfing', 4),
            ('velocity', 5), ('statistical', 6), ('fused', 7)
    ) AS detectors (detector, place)
    LEFT JOIN flags ON true
)
SELECT detector, count(*) FILTER (hit AND truth = 1) AS tp, count(*) FILTER (hit AND truth = 0) AS fp,
    count(*) FILTER (NOT hit AND truth = 1) AS fn, count(*) FILTER (NOT hit AND truth = 0) AS tn,
    if(tp + tn = 0, 0, (tp + tn) / (tp + fp + fn + tn)) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM verdicts
GROUP BY detector
