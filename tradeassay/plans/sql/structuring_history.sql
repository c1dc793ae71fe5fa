-- uses: daily_assessments
SELECT entity_id, activity_date, transaction_count, total_amount, near_threshold_count, risk_score,
    risk_level,
    risk_level = 'HIGH'
        AND lag(risk_level, 1, '') OVER (PARTITION BY entity_id ORDER BY activity_date) <> 'HIGH'
        AS escalated
FROM daily_assessments
