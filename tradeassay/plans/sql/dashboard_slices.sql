-- uses: dashboard_cube
SELECT * FROM dashboard_cube WHERE txn_count > 0
