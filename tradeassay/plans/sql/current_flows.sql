SELECT *,
    [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
     FOR t IN [primary_value, net_wgt, fob_value, cif_value]] AS number,
    number[1] AS value_usd, number[2] AS quantity_kg
FROM trade_flows
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetched_at DESC) = 1
