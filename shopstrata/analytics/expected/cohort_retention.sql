WITH
activities AS (
    SELECT user_id, bought, date_trunc('week', event_time)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM (
        SELECT user_id, event_time, false AS bought FROM bronze_clickstream
        UNION ALL
        SELECT user_id, event_time, true FROM bronze_order_events WHERE status = 'placed'
    )
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS week_number,
    cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (bought) AS buyers,
    active_users / cohort_size AS retention
FROM activities
JOIN (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activities GROUP BY ALL
) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
