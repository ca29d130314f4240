SELECT * FROM silver_orders
WHERE greatest(length(order_id) - 50, length(customer_id) - 50, length(order_status) - 30) <= 0
