-- uses: current_flows
SELECT record_id, fetched_at, reporter_desc AS reporter, partner_desc AS partner,
    flow_desc AS trade_flow, cmd_code AS hs_code, cmd_desc AS product, ref_period AS trade_year,
    value_usd, quantity_kg, qty_unit_abbr AS unit, number[3] AS fob_value, number[4] AS cif_value,
    value_usd / nullif(quantity_kg, 0) AS unit_price
FROM current_flows
