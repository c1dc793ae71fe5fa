SELECT *, coalesce(unit_price_usd > 1.2 * market_spot_price, false) AS price,
    coalesce(total_value_usd BETWEEN 9800 AND 10000, false) AS structuring,
    coalesce(vendor_country IN ('Sanctioned_Proxy_Alpha', 'Sanctioned_Proxy_Beta', 'Iran',
        'North Korea', 'Russia', 'Syria'), false) AS country
FROM ledger
