-- uses: dim_commodity
SELECT commodity, total_value_usd,
    100 * total_value_usd / (SELECT nullif(sum(total_value_usd), 0) FROM ledger) AS share_pct
FROM dim_commodity
