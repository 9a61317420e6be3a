SELECT * FROM order_states
