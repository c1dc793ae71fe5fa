-- uses: shipment_delay_risk
SELECT origin, destination, count(*) AS shipment_count, count(risk_level) AS graded_count,
    count(*) FILTER (risk_level = 'INVALID') AS invalid_count,
    count(*) FILTER (risk_level IN ('HIGH', 'CRITICAL')) AS severe_count,
    count(*) FILTER (is_anomaly) AS anomaly_count,
    median(actual_delay_days) FILTER (risk_level <> 'INVALID') AS median_delay_days,
    avg(delay_deviation) FILTER (risk_level <> 'INVALID') AS avg_deviation_days
FROM shipments JOIN shipment_delay_risk USING (shipment_id)
GROUP BY origin, destination
