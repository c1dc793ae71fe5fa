-- uses: current_flows
WITH partners AS (
    SELECT reporter_code, flow_code, cmd_code, ref_period, partner_desc AS partner,
        coalesce(sum(value_usd), 0) AS value_usd, count(*) AS record_count
    FROM current_flows
    WHERE reporter_code || flow_code || cmd_code || ref_period || partner_desc IS NOT NULL
    GROUP BY ALL
)
SELECT reporter_code, flow_code, cmd_code, ref_period,
    row_number() OVER (PARTITION BY reporter_code, flow_code, cmd_code, ref_period
        ORDER BY round(value_usd, 2) DESC, partner)::INT AS partner_rank,
    partner, value_usd, record_count
FROM partners
QUALIFY partner_rank <= 5
