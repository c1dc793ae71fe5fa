WITH owned AS (
    SELECT transaction_id, unnest([1, 2, 3]) AS place,
        unnest(['vendor_country_' || vendor_country, 'commodity_' || commodity,
            'payment_method_' || payment_method]) AS name
    FROM ledger
), indicators AS (
    SELECT name, (row_number() OVER (ORDER BY place, name) - 1)::INT AS number
    FROM (
        SELECT place, name FROM owned WHERE name IS NOT NULL GROUP BY place, name
        QUALIFY name > min(name) OVER (PARTITION BY place)
    )
), hot AS (
    SELECT transaction_id, list(number ORDER BY number) AS numbers, list(name ORDER BY number) AS names
    FROM owned JOIN indicators USING (name) GROUP BY transaction_id
)
SELECT transaction_id, volume_mt, market_spot_price, unit_price_usd, total_value_usd,
    (SELECT count(*)::INT FROM indicators) AS indicator_count,
    coalesce(numbers, []) AS hot_positions, coalesce(names, []) AS hot_names
FROM ledger LEFT JOIN hot USING (transaction_id)
