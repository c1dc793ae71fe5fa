SELECT made_at::DATE AS activity_date, channel, count(*) FILTER (timely) AS transfer_count,
    coalesce(sum(amount) FILTER (timely), 0) AS total_amount,
    count(*) FILTER (timely AND amount BETWEEN 8500 AND 9990) AS near_threshold_count,
    count(*) FILTER (NOT timely) AS late_count
FROM (SELECT DISTINCT *, posted_at <= made_at + INTERVAL 24 HOURS AS timely FROM transfers)
WHERE made_at IS NOT NULL
GROUP BY ALL
