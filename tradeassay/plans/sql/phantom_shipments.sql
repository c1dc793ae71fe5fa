SELECT shipment_id, transaction_id,
    if(transaction_id IS NULL, 'no_deal_named', 'unknown_deal') AS reason,
    origin, destination, shipped_at, cargo_value_usd
FROM shipments
WHERE NOT EXISTS (FROM ledger WHERE ledger.transaction_id = shipments.transaction_id)
