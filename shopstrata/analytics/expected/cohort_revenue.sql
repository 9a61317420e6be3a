SELECT *,
    max(buyers) OVER (PARTITION BY cohort_week) AS cohort_size,
    sum(revenue) OVER (PARTITION BY cohort_week ORDER BY week_number) / cohort_size AS value_to_date
FROM (
    SELECT
        cohort_week,
        ((week - cohort_week) // 7)::INTEGER AS week_number,
        count(DISTINCT user_id) AS buyers,
        count(*) AS order_count,
        coalesce(sum(amount::DECIMAL(18, 4)), 0)::DOUBLE AS revenue
    FROM (
        SELECT *,
            date_trunc('week', ordered_at)::DATE AS week,
            min(week) OVER (PARTITION BY user_id) AS cohort_week
        FROM known_orders
        WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
            AND current_status IS DISTINCT FROM 'cancelled'
    )
    GROUP BY ALL
)
