-- uses: trade_flow_upsert
SELECT * EXCLUDE (fetched_at)
FROM trade_flow_upsert
WHERE record_id IN (
    SELECT record_id
    FROM current_flows
    JOIN countries ON numeric_code = reporter_code
    JOIN commodities ON commodities.hs_code = cmd_code
    WHERE commodity = 'Copper' AND ref_period = '2023'
        AND (flow_code = 'M' AND iso3 = 'CHN' OR flow_code = 'X' AND iso3 = 'CHL')
)
