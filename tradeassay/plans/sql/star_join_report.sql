-- uses: dim_vendor, dim_country, dim_commodity
SELECT vendor_risk_category, sanctions_status, commodity, count(*) AS txn_count,
    count(DISTINCT vendor_id) AS vendor_count,
    count(*) FILTER (suspicious_flag = 1) AS suspicious_count,
    coalesce(sum(fact.total_value_usd), 0) AS total_value_usd,
    100 * coalesce(sum(fact.total_value_usd), 0) / nullif(any_value(dim_commodity.total_value_usd), 0)
        AS commodity_share_pct
FROM star_schema_export AS fact
JOIN dim_country USING (vendor_country)
JOIN dim_vendor USING (vendor_id)
JOIN dim_commodity USING (commodity)
GROUP BY vendor_risk_category, sanctions_status, commodity
