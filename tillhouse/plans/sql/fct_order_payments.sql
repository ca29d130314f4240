SELECT md5(order_id || '-' || payment_sequential) AS order_payment_fact_key, order_id, payment_sequential,
       customer_key, order_status_key, payment_type_key, purchase_date_key, approved_date_key,
       payment_installments, payment_value, 1 AS payment_count
FROM stg_order_payments LEFT JOIN keyed_orders USING (order_id) LEFT JOIN dim_payment_type USING (payment_type)
