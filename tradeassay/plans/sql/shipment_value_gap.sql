SELECT transaction_id, vendor_id, total_value_usd, count(*) AS shipment_count,
    sum(cargo_value_usd) AS shipped_value_usd,
    (shipped_value_usd - total_value_usd) / total_value_usd AS gap,
    if(gap > 0, 'over', 'under') AS direction
FROM ledger JOIN shipments USING (transaction_id)
WHERE total_value_usd > 0
GROUP BY transaction_id, vendor_id, total_value_usd
HAVING bool_and(cargo_value_usd IS NOT NULL) AND abs(gap) > 0.2
