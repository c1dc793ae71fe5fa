-- uses: detector_results
WITH weightings (dropped, place, weight) AS (
    VALUES ('none', 0, 0), ('jurisdiction', 1, 25), ('pricing', 2, 25), ('benford', 3, 15),
        ('smurfing', 4, 15), ('velocity', 5, 10), ('statistical', 6, 10)
), indexed AS (
    SELECT dropped, is_fraud_ground_truth AS truth,
        [terms[k] FOR k IN range(1, 7) IF k <> place] AS kept,
        if(list_count(kept) = len(kept),
            round_even(round(list_sum(kept) * 1e4 / (100 - weight), 8), 0) / 100, NULL) AS score,
        unnest(range(20, 61, 5))::INT AS threshold
    FROM weightings LEFT JOIN detector_results ON true
)
SELECT dropped, threshold, count(*) FILTER (score >= threshold) AS flagged,
    count(*) FILTER (score >= threshold AND truth = 1) AS tp,
    count(*) FILTER (score >= threshold AND truth = 0) AS fp,
    count(*) FILTER (truth = 1) - tp AS fn,
    if(tp = 0, 0, tp / (tp + fp)) AS precision, if(tp = 0, 0, tp / (tp + fn)) AS recall
FROM indexed
GROUP BY dropped, threshold
