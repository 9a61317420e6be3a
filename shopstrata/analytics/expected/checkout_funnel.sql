WITH
timed AS (FROM distinct_clicks WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
one AS (
    SELECT session_id, min(event_time)::DATE AS day,
        min(event_time) FILTER (event_type = 'product_click') AS product
    FROM timed GROUP BY session_id
),
two AS (
    SELECT *, (
        SELECT min(event_time) FROM timed
        WHERE session_id = one.session_id AND event_type = 'add_to_cart' AND event_time >= product
    ) AS cart
    FROM one
),
three AS (
    SELECT *, (
        SELECT min(event_time) FROM timed
        WHERE session_id = two.session_id AND event_type = 'checkout' AND event_time >= cart
    ) AS checkout
    FROM two
)
SELECT day,
    count(*) AS sessions,
    count(product) AS reached_product,
    count(cart) AS reached_cart,
    count(checkout) AS reached_checkout,
    if(reached_product = 0, 0, reached_checkout / reached_product) AS completion_rate
FROM three
GROUP BY day
