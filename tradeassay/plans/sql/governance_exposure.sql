-- uses: governance_risk_scores
WITH trade AS (
    SELECT vendor_country, year(txn_date)::INT AS txn_year, count(*) AS txn_count,
        coalesce(sum(total_value_usd), 0) AS total_value_usd, iso3
    FROM ledger LEFT JOIN countries ON country_name = vendor_country
    WHERE vendor_country IS NOT NULL AND txn_date IS NOT NULL
    GROUP BY ALL
)
SELECT trade.*, obs_year AS score_year, composite_risk_score
FROM trade
ASOF LEFT JOIN (FROM governance_risk_scores WHERE composite_risk_score IS NOT NULL) AS scores
    ON scores.iso3 = trade.iso3 AND txn_year >= obs_year
