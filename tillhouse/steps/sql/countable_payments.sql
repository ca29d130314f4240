SELECT order_id, payment_sequential, 1 AS payment_count FROM silver_order_payments
