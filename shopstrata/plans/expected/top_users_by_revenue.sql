SELECT
    row_number() OVER (
        ORDER BY round(total_revenue, 2) DESC, user_id NULLS LAST, total_clicks DESC
    )::INTEGER AS place,
    *
FROM user_totals
QUALIFY place <= 20
