SELECT *, false AS inserted FROM distinct_clicks
UNION ALL
SELECT DISTINCT *, true
FROM valid_click_messages AS new
WHERE NOT EXISTS (
    FROM bronze_clickstream AS old
    WHERE [old.user_id, old.session_id, old.event_type, old.page, old."timestamp"]
        IS NOT DISTINCT FROM
        [new.user_id, new.session_id, new.event_type, new.page, new."timestamp"]
)
