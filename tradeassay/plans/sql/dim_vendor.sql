-- uses: star_schema_export
SELECT vendor_id, any_value(vendor_country ORDER BY transaction_id) AS vendor_country,
    count(*) AS total_txn_count, coalesce(sum(total_value_usd), 0) AS total_txn_volume_usd,
    avg(usi_score) AS avg_usi_score, count(*) FILTER (suspicious_flag = 1) AS high_risk_txn_count,
    CASE WHEN avg_usi_score <= 20 + 1e-9 THEN 'Low Risk'
        WHEN avg_usi_score <= 35 + 1e-9 THEN 'Medium Risk'
        WHEN avg_usi_score IS NOT NULL THEN 'High Risk'
    END AS vendor_risk_category
FROM star_schema_export
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
