SELECT order_id, customer_key FROM keyed_orders
