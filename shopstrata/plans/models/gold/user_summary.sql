-- Clicks, orders, revenue and orders per click for each user. Revenue is added up as a decimal
-- wherever the amounts fit one, so that a rerun stores the same digits.
SELECT
    user_id,
    zeroifnull(click_count) AS total_clicks,
    zeroifnull(order_count) AS total_orders,
    zeroifnull(double(exact_revenue)) + zeroifnull(oversized_revenue) AS total_revenue,
    zeroifnull(try_divide(order_count, click_count)) AS conversion_rate
FROM (SELECT user_id, count(*) AS click_count FROM {stg_clickstream} GROUP BY ALL)
FULL JOIN (
    SELECT
        user_id,
        count(*) AS order_count,
        sum(exact_amount) AS exact_revenue,
        sum(amount) FILTER (WHERE exact_amount IS NULL) AS oversized_revenue
    FROM (SELECT *, try_cast(amount AS DECIMAL(28, 10)) AS exact_amount FROM {stg_orders})
    GROUP BY ALL
) USING (user_id)
