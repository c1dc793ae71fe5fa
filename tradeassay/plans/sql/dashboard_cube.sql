-- uses: dim_vendor
SELECT ['country+commodity+month', 'country+commodity', 'country+month', 'country',
        'commodity+month', 'commodity', 'month', 'all'][
        1 + grouping(vendor_country, commodity, txn_month)] AS sliced_by,
    vendor_country, commodity, txn_month,
    coalesce(sum(total_value_usd), 0) AS total_volume_usd, count(*) AS txn_count,
    count(*) FILTER (suspicious_flag = 1) AS suspicious_count,
    coalesce(sum(total_value_usd) FILTER (suspicious_flag = 1), 0) AS suspicious_volume_usd,
    coalesce(100 * avg(suspicious_flag), 0) AS suspicious_rate_pct, avg(usi_score) AS avg_usi_score,
    count(DISTINCT vendor_id) FILTER (vendor_risk_category = 'High Risk') AS high_risk_vendor_count,
    coalesce(100 * avg(ofac_sanction_flag), 0) AS sanctions_hit_rate_pct
FROM (SELECT *, date_trunc('month', txn_date)::DATE AS txn_month FROM star_schema_export)
LEFT JOIN (SELECT vendor_id, vendor_risk_category FROM dim_vendor) USING (vendor_id)
GROUP BY CUBE (vendor_country, commodity, txn_month)
