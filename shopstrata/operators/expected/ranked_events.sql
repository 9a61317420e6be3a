-- The order events under test, each with its status's place in the lifecycle.
SELECT *,
    CASE WHEN status IS NULL THEN 0 ELSE
        coalesce(list_position(['placed', 'paid', 'shipped', 'delivered', 'cancelled'], status), 6)
    END AS status_rank
FROM order_log
