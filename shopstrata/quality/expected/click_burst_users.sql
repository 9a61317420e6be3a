SELECT
    user_id,
    max(burst) AS peak_clicks,
    first(event_time ORDER BY burst DESC, event_time) AS peak_time,
    count(*) FILTER (burst >= 30) AS burst_clicks,
    count(*) AS click_count
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time) RANGE 59999999 PRECEDING
    ) AS burst
    FROM distinct_clicks
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY user_id
HAVING peak_clicks >= 30
