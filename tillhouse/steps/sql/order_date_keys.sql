SELECT order_id, strftime(COLUMNS('^(order_.*(?:timestamp|at|date))$'), '%Y%m%d')::INTEGER AS "\1_key"
FROM silver_orders
