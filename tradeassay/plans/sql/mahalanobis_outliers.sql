-- The covariance is inverted by elimination; the chi-square tail is the incomplete gamma series.
WITH points AS (
    SELECT transaction_id, commodity, ln(1 + volume_mt) AS u, unit_price_usd AS v,
        ln(1 + total_value_usd) AS w
    FROM ledger WHERE unit_price_usd IS NOT NULL AND volume_mt > -1 AND total_value_usd > -1
), shapes AS (
    SELECT commodity, avg(u) AS mean_u, avg(v) AS mean_v, avg(w) AS mean_w,
        var_samp(u) + 1e-6 AS a, covar_samp(u, v) AS b, covar_samp(u, w) AS c,
        var_samp(v) + 1e-6 AS d, covar_samp(v, w) AS e, var_samp(w) + 1e-6 AS f
    FROM points GROUP BY commodity HAVING count(*) > 1
), distances AS (
    SELECT transaction_id, u - mean_u AS x, v - mean_v - b / a * x AS y, w - mean_w - c / a * x AS z,
        d - b * b / a AS yy, e - b * c / a AS yz, f - c * c / a AS zz,
        x * x / a + (zz * y * y - 2 * yz * y * z + yy * z * z) / (yy * zz - yz * yz) AS squared
    FROM points JOIN shapes USING (commodity)
)
SELECT transaction_id, commodity, sqrt(squared) AS mahalanobis_dist,
    CASE WHEN squared = 0 THEN 1 WHEN squared > 80 THEN 0 ELSE 1 - list_sum([
        exp((k + 1.5) * ln(squared / 2) - squared / 2 - lgamma(k + 2.5)) FOR k IN range(120)])
    END AS mahalanobis_pvalue,
    if(mahalanobis_pvalue < 0.005, 1, 0) AS statistical_outlier
FROM ledger LEFT JOIN distances USING (transaction_id)
