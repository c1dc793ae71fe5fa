-- uses: indicator_panel_wide
SELECT iso3, obs_year, -control_of_corruption AS control_of_corruption_risk,
    -rule_of_law AS rule_of_law_risk, -regulatory_quality AS regulatory_quality_risk,
    -government_effectiveness AS government_effectiveness_risk,
    abs(trade_openness_pct_gdp - typical) / nullif(typical, 0) AS trade_concentration_risk,
    list_avg([control_of_corruption_risk, rule_of_law_risk, regulatory_quality_risk,
        government_effectiveness_risk, trade_concentration_risk]) AS composite_risk_score
FROM (SELECT *, median(trade_openness_pct_gdp) OVER () AS typical FROM indicator_panel_wide)
