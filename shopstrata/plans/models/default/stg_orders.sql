-- Each order's state from its partial updates: the first known buyer, amount and items, and the
-- last known status. Aggregates rather than windows, so a busy order id is reduced before the
-- shuffle.
WITH sequenced AS (
    SELECT
        *,
        struct(
            event_time,
            CASE
                WHEN status IS NULL THEN 0
                ELSE decode(
                    status, 'placed', 1, 'paid', 2, 'shipped', 3, 'delivered', 4, 'cancelled', 5, 6
                )
            END,
            status
        ) AS place
    FROM {bronze_orders}
)
SELECT
    order_id,
    (min(struct(place, user_id)) FILTER (WHERE user_id IS NOT NULL)).user_id AS user_id,
    (max(place) FILTER (WHERE status IS NOT NULL)).status AS current_status,
    (min(struct(place, amount)) FILTER (WHERE amount IS NOT NULL)).amount AS amount,
    (min(struct(place, items)) FILTER (WHERE items IS NOT NULL)).items AS items,
    min(place).event_time AS first_event_time,
    max(event_time) AS last_event_time
FROM sequenced
GROUP BY order_id
