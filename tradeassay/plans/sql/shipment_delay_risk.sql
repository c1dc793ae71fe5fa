-- uses: route_expected_delay
WITH delays AS (
    SELECT shipment_id, floor((epoch_us(shipped_at) - epoch_us(deal_at)) / 86400e6)::INT AS a,
        expected_delay_days AS e,
        CASE WHEN a < 0 THEN 1 WHEN a < e - 10 THEN 2 WHEN a <= e + 15 THEN 3 WHEN a <= e + 45 THEN 4
            WHEN a <= e + 105 THEN 5 WHEN a IS NOT NULL THEN 6 END AS grade
    FROM shipments AS s
    JOIN route_expected_delay AS r
        ON (s.origin, s.destination, s.incoterm) IS NOT DISTINCT FROM (r.origin, r.destination, r.incoterm)
)
SELECT shipment_id, a AS actual_delay_days, e AS expected_delay_days, a - e AS delay_deviation,
    ['INVALID', 'LOW', 'NORMAL', 'MEDIUM', 'HIGH', 'CRITICAL'][grade] AS risk_level,
    [100, 10, 0, 50, 80, 100][grade] AS risk_score,
    ['Shipment before deal date - impossible',
     'Fast shipping - verify air freight or nearby origin',
     'Within normal range',
     'Slightly delayed - monitor for patterns',
     'Significant delay - possible rerouting or storage (TBML indicator)',
     'Extreme delay - strong fraud indicator'][grade] AS flag,
    risk_score >= 50 AS is_anomaly
FROM delays
