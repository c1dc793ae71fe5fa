-- uses: current_indicators
SELECT iso3, obs_year, figure['NY.GDP.PCAP.CD'] AS gdp_per_capita,
    figure['NE.TRD.GNFS.ZS'] AS trade_openness_pct_gdp, figure['CC.EST'] AS control_of_corruption,
    figure['RL.EST'] AS rule_of_law, figure['RQ.EST'] AS regulatory_quality,
    figure['GE.EST'] AS government_effectiveness, figure['VA.EST'] AS voice_accountability,
    figure['PV.EST'] AS political_stability
FROM (
    SELECT iso3, obs_year, map_from_entries(list((indicator_code, obs_value))) AS figure
    FROM current_indicators
    WHERE indicator_code IN ('NY.GDP.PCAP.CD', 'NE.TRD.GNFS.ZS', 'CC.EST', 'RL.EST', 'RQ.EST',
        'GE.EST', 'VA.EST', 'PV.EST')
    GROUP BY ALL
)
