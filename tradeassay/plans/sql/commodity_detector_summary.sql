-- uses: price_anomalies, mahalanobis_outliers
WITH figures AS (
    SELECT ledger.commodity, count(*) AS txn_count, var_pop(price_residual) AS unexplained,
        var_pop(unit_price_usd) FILTER (price_residual IS NOT NULL) AS variance,
        avg(abs(unit_price_usd)) FILTER (price_residual IS NOT NULL) AS level,
        count(*) FILTER (price_anomaly = 1) AS price_anomalies,
        count(*) FILTER (statistical_outlier = 1) AS statistical_outliers
    FROM ledger
    JOIN price_anomalies USING (transaction_id)
    JOIN mahalanobis_outliers USING (transaction_id)
    WHERE ledger.commodity IS NOT NULL
    GROUP BY ledger.commodity
)
SELECT commodity, txn_count, if(variance = 0, 0, 1 - unexplained / variance) AS r2,
    if(sqrt(unexplained) < 1e-6 * level, 0, sqrt(unexplained)) AS sigma,
    price_anomalies, statistical_outliers
FROM figures
