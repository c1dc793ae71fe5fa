-- uses: indicator_panel_wide
WITH peers AS (
    SELECT *, median(trade_openness_pct_gdp) OVER () AS peer_median
    FROM (
        SELECT iso3, obs_year
        FROM unnest(['CHN', 'USA', 'DEU', 'JPN', 'IND', 'CHL', 'PER', 'AUS', 'ZAF', 'RUS', 'BRA',
            'CAN', 'MEX', 'KOR', 'IDN', 'IRN', 'ARE', 'SAU', 'TUR', 'POL']) AS chosen(iso3),
            unnest([2020, 2021, 2022, 2023]) AS years(obs_year)
    )
    LEFT JOIN indicator_panel_wide USING (iso3, obs_year)
), scores AS (
    SELECT iso3, obs_year, peer_median,
        list_avg([-control_of_corruption, -rule_of_law, -regulatory_quality,
            -government_effectiveness,
            abs(trade_openness_pct_gdp - peer_median) / nullif(peer_median, 0)]) AS score
    FROM peers
)
SELECT iso3, obs_year, peer_median, score AS composite_risk_score,
    CASE WHEN score IS NOT NULL THEN (
        SELECT 1 + count(*) FROM scores WHERE obs_year = own.obs_year AND score - own.score > 1e-9
    )::INT END AS risk_rank,
    score - (SELECT score FROM scores WHERE iso3 = own.iso3 AND obs_year = own.obs_year - 1)
        AS score_change
FROM scores AS own
