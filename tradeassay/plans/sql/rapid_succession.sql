-- uses: transfer_gaps
SELECT * EXCLUDE (previous_transfer_id), coalesce(time_diff_hours <= 24, false) AS is_rapid
FROM transfer_gaps
