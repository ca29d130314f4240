SELECT * REPLACE (lower(payment_type) AS payment_type) FROM raw_order_payments
