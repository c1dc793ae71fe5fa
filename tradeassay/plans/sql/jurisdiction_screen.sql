SELECT transaction_id, vendor_country,
    if(vendor_country IN ('Sanctioned_Proxy_Alpha', 'Sanctioned_Proxy_Beta', 'Iran', 'North Korea',
        'Russia', 'Syria', 'Cuba'), 1, 0) AS ofac_flag,
    CASE vendor_country
        WHEN 'Switzerland' THEN 0.05 WHEN 'Australia' THEN 0.06 WHEN 'Japan' THEN 0.07
        WHEN 'Germany' THEN 0.08 WHEN 'Canada' THEN 0.08 WHEN 'Singapore' THEN 0.09
        WHEN 'United States' THEN 0.10 WHEN 'United Arab Emirates' THEN 0.35
        WHEN 'Sanctioned_Proxy_Alpha' THEN 1 WHEN 'Sanctioned_Proxy_Beta' THEN 1
        ELSE 0.5
    END::DOUBLE AS jurisdiction_risk
FROM ledger
