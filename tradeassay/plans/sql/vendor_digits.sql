WITH amounts AS (
    SELECT vendor_id, list(format('{:.10e}', total_value_usd)[1]::INT) AS digits
    FROM ledger WHERE total_value_usd > 0 GROUP BY vendor_id
)
SELECT vendor_id, digit::INT AS digit, len([d FOR d IN digits IF d = digit]) AS observed_count,
    len(digits) * log10(1 + 1 / digit) AS expected_count,
    (observed_count - expected_count) ** 2 / expected_count AS chisq_part,
    observed_count > expected_count AS over_used
FROM (SELECT *, unnest(range(1, 10)) AS digit FROM amounts)
