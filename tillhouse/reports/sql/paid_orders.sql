SELECT order_id, max(payment_installments) AS max_installments, sum(payment_value) AS paid
FROM silver_order_payments GROUP BY order_id
