-- uses: vendor_burst_peak
WITH amounts AS (
    SELECT vendor_id, count(total_value_usd) AS n,
        if(avg(total_value_usd) > 0, stddev_pop(total_value_usd) / avg(total_value_usd), 1) AS cv,
        count(*) FILTER (list_bool_or([
            (total_value_usd % t + if(total_value_usd % t < 0, t, 0)) / t BETWEEN 0.85 AND 0.999
            FOR t IN [1e3, 5e3, 1e4, 5e4, 1e5]])) AS near
    FROM ledger WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT vendor_id, greatest(1 - cv / 0.5, 0) AS smurf_cv_score,
    least(greatest((coalesce(max_burst, 0) - 2) / 3, 0), 1) AS smurf_burst_score,
    least(near / greatest(0.15 * n, 1), 1) AS smurf_threshold_score,
    0.4 * smurf_cv_score + 0.3 * smurf_burst_score + 0.3 * smurf_threshold_score AS smurf_combined,
    if(round(smurf_combined, 12) > 0.5, 1, 0) AS smurf_anomaly
FROM amounts LEFT JOIN vendor_burst_peak USING (vendor_id)
