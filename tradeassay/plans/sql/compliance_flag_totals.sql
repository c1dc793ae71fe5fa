-- uses: compliance_flag_view
SELECT count(*) AS view_rows, count(*) FILTER (flag_sanction = 1) AS sanction_flags,
    count(*) FILTER (flag_smurfing = 1) AS smurfing_flags,
    count(*) FILTER (flag_price_dev = 1) AS price_dev_flags
FROM compliance_flag_view
