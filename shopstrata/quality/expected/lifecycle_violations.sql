SELECT order_id, from_status, status AS to_status, from_time, event_time AS to_time
FROM status_steps
WHERE from_status || '>' || status NOT IN (
    'placed>paid', 'paid>shipped', 'shipped>delivered',
    'placed>cancelled', 'paid>cancelled', 'shipped>cancelled'
)
