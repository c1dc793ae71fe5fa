-- uses: dim_vendor, shipment_delay_risk, structuring_profile
WITH shipping AS (
    SELECT vendor_id, count(shipment_id) AS shipment_count,
        count(*) FILTER (is_anomaly) AS delay_anomaly_count
    FROM ledger
    LEFT JOIN shipments USING (transaction_id)
    LEFT JOIN shipment_delay_risk USING (shipment_id)
    GROUP BY vendor_id
)
SELECT vendor_id, total_txn_count, high_risk_txn_count, vendor_risk_category,
    shipment_count, delay_anomaly_count, risk_level AS structuring_level,
    if(vendor_risk_category = 'High Risk', 1, 0) + if(delay_anomaly_count > 0, 1, 0)
        + if(risk_level = 'HIGH', 1, 0) AS warning_sources
FROM dim_vendor
JOIN shipping USING (vendor_id)
LEFT JOIN structuring_profile ON entity_id = vendor_id
