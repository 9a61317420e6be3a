SELECT *, first_event_time AS ordered_at FROM order_states WHERE order_id IS NOT NULL
