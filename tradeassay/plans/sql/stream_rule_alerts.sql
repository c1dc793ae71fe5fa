-- uses: jurisdiction_screen
SELECT *
FROM (
    SELECT transaction_id,
        unnest([
            if(ofac_flag = 1, 'sanction', NULL),
            if(total_value_usd BETWEEN 9800 AND 10000, 'structuring', NULL),
            if(abs(unit_price_usd - market_spot_price) / nullif(market_spot_price, 0) > 0.15,
                'price_deviation', NULL),
            if(unit_price_usd > 1.2 * market_spot_price, 'over_invoicing', NULL),
            if(total_value_usd % 1000 = 0, 'round_amount', NULL)]) AS rule,
        vendor_id, txn_date, total_value_usd
    FROM ledger JOIN jurisdiction_screen USING (transaction_id)
)
WHERE rule IS NOT NULL
