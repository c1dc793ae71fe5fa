-- uses: compliance_flag_view
WITH loaded AS (
    SELECT *, count(*) OVER (PARTITION BY vendor_id ORDER BY txn_date
        RANGE INTERVAL 7 DAYS PRECEDING) AS pace
    FROM ledger WHERE COLUMNS(* EXCLUDE (is_fraud_ground_truth)) IS NOT NULL
), vendors AS (
    SELECT count(*) FILTER (total_value_usd BETWEEN 8000 AND 9999) AS structured, max(pace) AS pace
    FROM loaded GROUP BY vendor_id, vendor_country
)
SELECT count(*) AS rows_loaded, (SELECT count(*) FROM ledger) - count(*) AS rows_rejected,
    count(DISTINCT loaded.vendor_country) FILTER (
        flag_sanction = 1 OR loaded.vendor_country IN ('Iran', 'North Korea', 'Syria', 'Russia')
    ) AS sanction_report_rows,
    (SELECT least(count(*), 10) FROM vendors WHERE structured >= 3) AS structuring_report_rows,
    count(DISTINCT loaded.commodity) AS price_report_rows,
    (SELECT least(count(*), 10) FROM vendors WHERE pace >= 10) AS velocity_report_rows,
    count(*) AS view_rows, count(*) FILTER (flag_sanction = 1) AS sanction_flags,
    count(*) FILTER (flag_smurfing = 1) AS smurfing_flags,
    count(*) FILTER (flag_price_dev = 1) AS price_dev_flags
FROM loaded JOIN compliance_flag_view USING (transaction_id)
