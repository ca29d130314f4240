SELECT * FROM silver_order_payments WHERE greatest(length(order_id), length(payment_type)) <= 50
