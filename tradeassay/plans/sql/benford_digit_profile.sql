-- uses: benford_vendor_test
SELECT * FROM vendor_digits
WHERE vendor_id IN (SELECT vendor_id FROM benford_vendor_test WHERE benford_anomaly = 1)
