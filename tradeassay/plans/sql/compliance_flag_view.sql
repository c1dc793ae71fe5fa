SELECT transaction_id, txn_date, vendor_id, vendor_country, commodity, total_value_usd, payment_method,
    if(vendor_country ILIKE '%sanctioned%', 1, 0) AS flag_sanction,
    if(total_value_usd BETWEEN 8000 AND 9999, 1, 0) AS flag_smurfing,
    if(abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) > 0.15, 1, 0)
        AS flag_price_dev
FROM ledger
