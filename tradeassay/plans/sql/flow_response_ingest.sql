WITH answers AS (
    SELECT response_id, json_extract(try_cast(payload AS JSON), '$.data[*]') AS records
    FROM flow_responses
), elements AS (
    SELECT response_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS r
    FROM answers WHERE list_bool_and([json_type(r) = 'OBJECT' FOR r IN records])
), numbered AS (
    SELECT *,
        [CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
         FOR t IN [r ->> 'primaryValue', r ->> 'netWgt', r ->> 'fobvalue', r ->> 'cifvalue']] AS number
    FROM elements
)
SELECT response_id, record_no, r ->> 'reporterDesc' AS reporter, r ->> 'partnerDesc' AS partner,
    r ->> 'flowDesc' AS trade_flow, r ->> 'cmdCode' AS hs_code, r ->> 'cmdDesc' AS product,
    r ->> 'period' AS trade_year, number[1] AS value_usd, number[2] AS quantity_kg,
    r ->> 'qtyUnitAbbr' AS unit, number[3] AS fob_value, number[4] AS cif_value,
    number[1] / nullif(number[2], 0) AS unit_price
FROM numbered
