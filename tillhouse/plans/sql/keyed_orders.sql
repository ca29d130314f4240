SELECT order_id, customer_key, order_status_key,
       strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_date_key,
       strftime(order_approved_at, '%Y%m%d')::INTEGER AS approved_date_key,
       strftime(order_delivered_carrier_date, '%Y%m%d')::INTEGER AS delivered_carrier_date_key,
       strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivered_customer_date_key,
       strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS estimated_delivery_date_key
FROM stg_orders
LEFT JOIN (SELECT * FROM dim_customers WHERE is_current) USING (customer_id)
LEFT JOIN dim_order_status USING (order_status)
