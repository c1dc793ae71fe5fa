SELECT *
FROM country_indicators
QUALIFY row_number() OVER (PARTITION BY iso3, indicator_code, obs_year ORDER BY released_on DESC) = 1
