-- uses: vendor_digits
SELECT vendor_id, coalesce(sum(observed_count), 0)::BIGINT AS n_digits,
    if(n_digits >= 20, sum(chisq_part), 0) AS benford_chisq,
    exp(-benford_chisq / 2)
        * (1 + benford_chisq / 2 + benford_chisq ** 2 / 8 + benford_chisq ** 3 / 48) AS benford_pvalue,
    if(benford_pvalue < 0.05, 1, 0) AS benford_anomaly
FROM (SELECT DISTINCT vendor_id FROM ledger WHERE vendor_id IS NOT NULL)
LEFT JOIN vendor_digits USING (vendor_id)
GROUP BY vendor_id
