SELECT vendor_country, sanctioned_country, count(*) AS txn_count,
    coalesce(sum(total_value_usd), 0) AS total_value_usd
FROM ledger
JOIN unnest([
    'Sanctioned_Proxy_Alpha', 'Sanctioned_Proxy_Beta', 'Iran', 'North Korea', 'Russia', 'Syria', 'Cuba'
]) AS listed (sanctioned_country)
    ON lower(regexp_replace(vendor_country, '\PL', '', 'g'))
        = lower(regexp_replace(sanctioned_country, '\PL', '', 'g'))
WHERE vendor_country <> sanctioned_country
GROUP BY vendor_country, sanctioned_country
