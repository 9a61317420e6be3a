SELECT order_id, user_id, ordered_at, amount,
    row_number() OVER w AS order_number,
    (epoch_us(ordered_at) - epoch_us(lag(ordered_at) OVER w)) / 1e6 AS seconds_since_previous,
    sum(coalesce(amount, 0)) OVER w AS revenue_to_date
FROM known_orders
WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ordered_at, order_id)
