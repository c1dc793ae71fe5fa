-- uses: shipment_delay_risk
SELECT shipment_id, level AS risk_level, transaction_id,
    deal_at + to_days(expected_delay_days + slack) AS due_at, shipped_at AS resolved_at
FROM shipments JOIN shipment_delay_risk USING (shipment_id),
    (VALUES ('MEDIUM', 16), ('HIGH', 46), ('CRITICAL', 106)) AS levels(level, slack)
WHERE due_at <= coalesce(
    shipped_at, (SELECT max(greatest(deal_at, shipped_at)) FROM shipments WHERE deal_at IS NOT NULL)
)
