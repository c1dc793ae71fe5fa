-- uses: dashboard_cube
SELECT * EXCLUDE (sliced_by, vendor_country, commodity, txn_month)
FROM dashboard_cube
WHERE sliced_by = 'all'
