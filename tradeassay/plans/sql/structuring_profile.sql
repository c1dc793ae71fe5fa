-- uses: daily_assessments
SELECT * EXCLUDE (activity_date)
FROM daily_assessments
QUALIFY activity_date = max(activity_date) OVER (PARTITION BY entity_id)
