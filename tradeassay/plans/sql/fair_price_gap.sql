-- uses: price_anomalies
SELECT transaction_id, ledger.commodity, unit_price_usd, predicted_price,
    (unit_price_usd - predicted_price) / predicted_price AS gap,
    if(gap > 0, 'over', 'under') AS direction
FROM ledger JOIN price_anomalies USING (transaction_id)
WHERE predicted_price > 0.001 AND abs(gap) > 0.2
