-- uses: dim_country
SELECT row_number() OVER (ORDER BY round(total_value_usd, 2) DESC, vendor_country)::INT AS country_rank,
    vendor_country, total_value_usd,
    100 * total_value_usd / (SELECT nullif(sum(total_value_usd), 0) FROM ledger) AS share_pct
FROM dim_country
QUALIFY country_rank <= 5
