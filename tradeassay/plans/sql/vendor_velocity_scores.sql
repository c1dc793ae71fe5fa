SELECT vendor_id, count(txn_date) AS dated_count,
    if(dated_count >= 3, avg((gap = 0)::INT), NULL) AS zero_gap_share,
    if(dated_count >= 3, avg(gap), NULL) AS mean_gap_days,
    greatest(if(dated_count >= 3, least(3 * count(*) FILTER (gap = 0) / count(gap), 1), 0),
        if(mean_gap_days < 3 AND dated_count > 20, 0.5, 0)) AS velocity_score,
    if(velocity_score > 0.4, 1, 0) AS velocity_anomaly
FROM (
    SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY vendor_id ORDER BY txn_date) AS gap
    FROM ledger WHERE vendor_id IS NOT NULL
)
GROUP BY vendor_id
