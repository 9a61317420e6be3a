-- The rows of purchase_propensity without their learned score.
SELECT
    user_id,
    count(*) AS past_clicks,
    EXISTS (
        SELECT 1 FROM bronze_order_events AS placed
        WHERE placed.user_id = clicks.user_id AND status = 'placed'
            AND placed.event_time >= '2026-04-27' AND placed.event_time < '2026-05-11'
    ) AS ordered
FROM distinct_clicks AS clicks
WHERE user_id IS NOT NULL AND event_time < '2026-04-27'
GROUP BY user_id
