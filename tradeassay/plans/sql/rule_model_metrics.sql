-- uses: fraud_rule_hits
WITH verdicts AS (
    SELECT model, is_fraud_ground_truth AS truth,
        [price, structuring, country, price OR structuring OR country][place] AS hit
    FROM (VALUES ('price_rule', 1), ('structuring_rule', 2), ('country_rule', 3), ('any_rule', 4))
        AS models (model, place)
    LEFT JOIN fraud_rule_hits ON true
)
SELECT model, count(*) FILTER (hit AND truth = 1) AS tp, count(*) FILTER (hit AND truth = 0) AS fp,
    count(*) FILTER (NOT hit AND truth = 1) AS fn, count(*) FILTER (NOT hit AND truth = 0) AS tn,
    if(tp + tn = 0, 0, (tp + tn) / (tp + fp + fn + tn)) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM verdicts
GROUP BY model
