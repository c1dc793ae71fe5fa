WITH split AS (
    SELECT *,
        regexp_full_match(csv_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){9}') AS well_formed,
        [trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
         FOR f IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM ledger_feed
    WHERE trim(csv_line, ' ') <> '' AND NOT starts_with(csv_line, 'transaction_id,')
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(field[2], '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
            THEN try_strptime(field[2], ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE
        END AS txn_date,
        [CASE WHEN regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
         FOR f IN field[6:9]] AS number
    FROM split
), judged AS (
    SELECT *,
        CASE WHEN NOT well_formed THEN 'malformed'
            WHEN list_contains(field, '') THEN 'missing_value'
            WHEN txn_date IS NULL THEN 'bad_date'
            WHEN list_count(number) < 4 THEN 'bad_number'
        END AS reason
    FROM typed
)
SELECT line_id, file_name, received_at, csv_line, reason,
    ['transaction_id', 'txn_date', 'vendor_id', 'vendor_country', 'commodity', 'volume_mt',
     'market_spot_price', 'unit_price_usd', 'total_value_usd', 'payment_method'][
        CASE reason WHEN 'missing_value' THEN list_position(field, '')
            WHEN 'bad_date' THEN 2
            WHEN 'bad_number' THEN 5 + list_position([n IS NULL FOR n IN number], true)
        END] AS bad_column,
    field[1] AS transaction_id, txn_date, field[3] AS vendor_id, field[4] AS vendor_country,
    field[5] AS commodity, number[1] AS volume_mt, number[2] AS market_spot_price,
    number[3] AS unit_price_usd, number[4] AS total_value_usd, field[10] AS payment_method,
    row_number() OVER (PARTITION BY reason, field[1] ORDER BY received_at DESC, line_id DESC) AS age,
    count(*) OVER (PARTITION BY reason, field[1]) AS version_count
FROM judged
