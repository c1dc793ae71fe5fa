SELECT * REPLACE (
    nullif(transaction_id, '') AS transaction_id, nullif(vendor_id, '') AS vendor_id,
    nullif(vendor_country, '') AS vendor_country, nullif(commodity, '') AS commodity,
    nullif(payment_method, '') AS payment_method)
FROM ledger
