SELECT transaction_id, min(transaction_id) OVER w AS first_transaction_id,
    count(*) OVER w AS bookings, * EXCLUDE (transaction_id, is_fraud_ground_truth)
FROM ledger
WINDOW w AS (PARTITION BY txn_date, vendor_id, vendor_country, commodity, volume_mt,
    market_spot_price, unit_price_usd, total_value_usd, payment_method)
QUALIFY transaction_id > first_transaction_id
