SELECT vendor_country, count(*) AS total_txns, coalesce(sum(total_value_usd), 0) AS total_value_usd,
    if(vendor_country IN ('Sanctioned_Proxy_Alpha', 'Sanctioned_Proxy_Beta', 'Iran', 'North Korea',
        'Russia', 'Syria'), 'Sanctioned / High Risk', 'Standard Jurisdiction') AS sanctions_status
FROM ledger
WHERE vendor_country IS NOT NULL
GROUP BY vendor_country
