SELECT DISTINCT dense_rank() OVER (ORDER BY payment_type) AS payment_type_key, payment_type
FROM stg_order_payments WHERE payment_type IS NOT NULL
