-- uses: feed_lines
WITH statements AS (
    SELECT * EXCLUDE (is_fraud_ground_truth) FROM ledger
    UNION ALL BY NAME
    SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity, volume_mt,
        market_spot_price, unit_price_usd, total_value_usd, payment_method,
        line_id AS source_line_id, received_at AS valid_from
    FROM feed_lines WHERE reason IS NULL
), compared AS (
    SELECT *, row_number() OVER w AS place, [name FOR name IN [
        if(txn_date IS DISTINCT FROM lag(txn_date) OVER w, 'txn_date', NULL),
        if(vendor_id IS DISTINCT FROM lag(vendor_id) OVER w, 'vendor_id', NULL),
        if(vendor_country IS DISTINCT FROM lag(vendor_country) OVER w, 'vendor_country', NULL),
        if(commodity IS DISTINCT FROM lag(commodity) OVER w, 'commodity', NULL),
        if(volume_mt IS DISTINCT FROM lag(volume_mt) OVER w, 'volume_mt', NULL),
        if(market_spot_price IS DISTINCT FROM lag(market_spot_price) OVER w, 'market_spot_price', NULL),
        if(unit_price_usd IS DISTINCT FROM lag(unit_price_usd) OVER w, 'unit_price_usd', NULL),
        if(total_value_usd IS DISTINCT FROM lag(total_value_usd) OVER w, 'total_value_usd', NULL),
        if(payment_method IS DISTINCT FROM lag(payment_method) OVER w, 'payment_method', NULL)
    ] IF name IS NOT NULL] AS changed
    FROM statements
    WINDOW w AS (PARTITION BY transaction_id ORDER BY valid_from NULLS FIRST, source_line_id)
)
SELECT transaction_id, (row_number() OVER w)::INT AS version_no,
    * EXCLUDE (transaction_id, place, changed), lead(valid_from) OVER w AS valid_to,
    if(place = 1, [], changed) AS changed_columns
FROM compared
WHERE place = 1 OR len(changed) > 0
WINDOW w AS (PARTITION BY transaction_id ORDER BY place)
