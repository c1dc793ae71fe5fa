SELECT count(*) AS txn_count, count(DISTINCT vendor_id) AS vendor_count,
    count(DISTINCT vendor_country) AS country_count, count(DISTINCT commodity) AS commodity_count,
    min(txn_date) AS first_date, max(txn_date) AS last_date,
    min(unit_price_usd) AS min_unit_price, max(unit_price_usd) AS max_unit_price
FROM ledger
