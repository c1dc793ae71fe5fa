-- uses: jurisdiction_screen, price_anomalies, benford_vendor_test, vendor_smurf_scores, vendor_velocity_scores, mahalanobis_outliers
WITH joined AS (
    SELECT ledger.*, ofac_flag, jurisdiction_risk,
        predicted_price, price_residual, price_zscore, price_anomaly,
        coalesce(benford_chisq, 0) AS benford_chisq, coalesce(benford_pvalue, 1) AS benford_pvalue,
        coalesce(benford_anomaly, 0) AS benford_anomaly,
        coalesce(smurf_cv_score, 0) AS smurf_cv_score,
        coalesce(smurf_burst_score, 0) AS smurf_burst_score,
        coalesce(smurf_threshold_score, 0) AS smurf_threshold_score,
        round_even(round(coalesce(smurf_combined, 0) * 1e4, 6), 0) / 1e4 AS smurf_combined,
        coalesce(smurf_anomaly, 0) AS smurf_anomaly,
        round_even(round(coalesce(velocity_score, 0) * 1e4, 6), 0) / 1e4 AS velocity_score,
        coalesce(velocity_anomaly, 0) AS velocity_anomaly,
        mahalanobis_dist, mahalanobis_pvalue, statistical_outlier
    FROM ledger
    JOIN jurisdiction_screen USING (transaction_id)
    JOIN price_anomalies USING (transaction_id)
    JOIN mahalanobis_outliers USING (transaction_id)
    LEFT JOIN benford_vendor_test USING (vendor_id)
    LEFT JOIN vendor_smurf_scores USING (vendor_id)
    LEFT JOIN vendor_velocity_scores USING (vendor_id)
)
SELECT *,
    [25 * jurisdiction_risk, 25 * if(abs(price_zscore) > 5, 1, abs(price_zscore) / 5),
     15 * (1 - benford_pvalue), 15 * smurf_combined, 10 * velocity_score,
     10 * (1 - mahalanobis_pvalue)] AS terms
FROM joined
