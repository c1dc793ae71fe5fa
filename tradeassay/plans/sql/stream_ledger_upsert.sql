-- uses: feed_lines
SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity, volume_mt, market_spot_price,
    unit_price_usd, total_value_usd, payment_method, line_id AS source_line_id, version_count
FROM feed_lines
WHERE reason IS NULL AND age = 1
