-- uses: transfer_gaps
SELECT * FROM transfer_gaps WHERE time_diff_hours <= 24
