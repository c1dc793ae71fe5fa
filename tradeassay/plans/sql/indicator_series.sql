-- uses: current_indicators
SELECT obs_year, obs_value, released_on
FROM (SELECT unnest([2020, 2021, 2022, 2023]) AS obs_year)
LEFT JOIN (FROM current_indicators WHERE iso3 = 'CHN' AND indicator_code = 'CC.EST') USING (obs_year)
