WITH limits AS (
    SELECT *, total_value_usd <= quantile_cont(total_value_usd, 0.25) OVER () AS small,
        total_value_usd > quantile_cont(total_value_usd, 0.99) OVER () AS high
    FROM ledger
), counted AS (
    SELECT *, count(vendor_id) FILTER (small) OVER (PARTITION BY vendor_id) AS small_deals FROM limits
)
SELECT transaction_id,
    if(vendor_country IN ('Sanctioned_Proxy_Alpha', 'Sanctioned_Proxy_Beta', 'Iran', 'North Korea',
        'Russia', 'Syria', 'Cuba'), 1, 0) AS ofac_country_risk,
    if(if(market_spot_price = 0, unit_price_usd <> 0,
        abs(unit_price_usd - market_spot_price) / market_spot_price > 0.08), 1, 0)
        AS price_deviation_risk,
    if(high, 1, 0) AS high_value_risk,
    if(total_value_usd % 1000 = 0, 1, 0) AS round_number_risk,
    if(payment_method = 'Open_Account', 1, 0) AS payment_method_risk,
    coalesce(small, false) AS small_transaction,
    if(small AND small_deals >= 4, 1, 0) AS smurfing_risk,
    ofac_country_risk + price_deviation_risk + high_value_risk + round_number_risk
        + payment_method_risk + smurfing_risk AS suspicion_score,
    if(suspicion_score >= 2, 'Suspicious', 'Non-Suspicious') AS suspicious_label
FROM counted
