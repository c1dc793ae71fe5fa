WITH bills AS (
    SELECT * FROM bills_of_lading
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY issued_at DESC) = 1
), lots AS (
    SELECT bill_id, lot.transaction_id, lot.hs_code AS shipped_code, lot.value_usd
    FROM (SELECT bill_id, unnest(cargo) AS lot FROM bills)
    WHERE lot.transaction_id IS NOT NULL
), invoices AS (
    SELECT transaction_id, total_value_usd AS invoice_usd, hs_code, true AS is_booked
    FROM ledger LEFT JOIN commodities USING (commodity)
)
SELECT transaction_id, invoice_usd, count(bill_id) AS lot_count,
    count(DISTINCT bill_id) AS bill_count, coalesce(sum(value_usd), 0) AS cargo_usd,
    CASE WHEN is_booked IS NULL THEN 'uninvoiced'
        WHEN coalesce(invoice_usd, 0) <= 0 THEN 'not_comparable'
        WHEN lot_count = 0 THEN 'unshipped'
        WHEN bool_or(shipped_code <> hs_code) THEN 'wrong_goods'
        WHEN bool_or(value_usd IS NULL) THEN 'unvalued'
        WHEN cargo_usd - invoice_usd > 0.2 * invoice_usd + 0.001 THEN 'over_shipped'
        WHEN invoice_usd - cargo_usd > 0.2 * invoice_usd + 0.001 THEN 'under_shipped'
        ELSE 'matched'
    END AS status
FROM invoices FULL JOIN lots USING (transaction_id)
GROUP BY transaction_id, invoice_usd, is_booked
