SELECT vendor_country, count(*) AS total_transactions,
    round(sum(total_value_usd)::DECIMAL(38, 8), 2)::DOUBLE AS total_volume_usd,
    round(avg(total_value_usd)::DECIMAL(38, 8), 2)::DOUBLE AS avg_txn_value
FROM ledger
WHERE vendor_country ILIKE '%sanctioned%'
    OR vendor_country IN ('Iran', 'North Korea', 'Syria', 'Russia')
GROUP BY vendor_country
ORDER BY total_volume_usd DESC, vendor_country
