-- The order events under test, unless a query defines this name itself.
SELECT * FROM bronze_order_events
