WITH
calendar AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(event_time)), max(event_time), INTERVAL 1 HOUR
    )) AS hour_start
    FROM bronze_clickstream
),
hours AS (
    SELECT hour_start,
        count(DISTINCT b) FILTER (event_time IS NOT NULL) AS click_count,
        count(event_time) - click_count AS repeated_rows
    FROM calendar LEFT JOIN bronze_clickstream AS b ON date_trunc('hour', event_time) = hour_start
    GROUP BY hour_start
)
SELECT *,
    CASE WHEN count(*) OVER week = 7 THEN quantile_disc(click_count, 0.5) OVER week END AS baseline,
    CASE
        WHEN click_count < baseline / 3 THEN 'low'
        WHEN baseline > 0 AND click_count > 3 * baseline THEN 'high'
    END AS alert
FROM hours
WINDOW week AS (
    PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
