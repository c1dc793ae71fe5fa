-- uses: placed_transfers
WITH days AS (
    SELECT entity_id, made_at::DATE AS activity_date, max(made_at) AS closing
    FROM placed_transfers GROUP BY ALL
), figures AS (
    SELECT entity_id, activity_date, count(*) AS n,
        coalesce(sum(amount::DECIMAL(38, 6)), 0)::DOUBLE AS total,
        total / nullif(count(amount), 0) AS mean,
        100 * count(*) FILTER (amount < 10000) / n AS below_pct,
        count(*) FILTER (amount >= 8500 AND amount < 10000) AS k
    FROM days JOIN placed_transfers USING (entity_id)
    WHERE made_at BETWEEN closing - INTERVAL 720 HOURS AND closing
    GROUP BY entity_id, activity_date
), signs AS (
    SELECT *, total > 30000 AND n >= 5 AS large, k >= 3 AS near, below_pct > 80 AND n > 5 AS below,
        n >= 10 AND mean < 5000 AS frequent
    FROM figures
)
SELECT entity_id, activity_date, total AS total_amount, n AS transaction_count, mean AS avg_amount,
    below_pct AS below_threshold_pct, k AS near_threshold_count,
    if(large, 30, 0) + if(near, 40, 0) + if(below, 20, 0) + if(frequent, 10, 0) AS risk_score,
    CASE WHEN risk_score >= 60 THEN 'HIGH' WHEN risk_score >= 30 THEN 'MEDIUM' ELSE 'LOW' END
        AS risk_level,
    [reason FOR reason IN [
        if(large, 'Multiple transactions totaling >3x threshold', NULL),
        if(near, k || ' transactions near threshold', NULL),
        if(below, 'Most transactions below threshold', NULL),
        if(frequent, 'High frequency, low average amount', NULL)] IF reason IS NOT NULL] AS flags
FROM signs
