-- Java writes numbers from 1e7 upwards and below 1e-3 in the form 1.5E7.
SELECT
    order_id AS key,
    '{' || array_to_string(members, ',') || '}' AS value,
    list_count(members)::INTEGER AS field_count,
    order_id, user_id, status, amount, items, "timestamp"
FROM (
    SELECT *, [
        '"order_id":' || to_json(order_id),
        '"user_id":' || to_json(user_id),
        '"status":' || to_json(status),
        '"amount":' || if(
            amount = 0 OR abs(amount) >= 1e-3 AND abs(amount) < 1e7,
            amount::VARCHAR,
            regexp_replace(printf('%.14e', amount), '(\.\d+?)0*e\+?(-?)0*(\d+)', '\1E\2\3')
        ),
        '"items":' || to_json(items),
        '"timestamp":' || to_json("timestamp")
    ] AS members
    FROM bronze_order_events
    WHERE order_id IS NOT NULL
)
