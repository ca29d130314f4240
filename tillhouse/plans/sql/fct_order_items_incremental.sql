SELECT f.* REPLACE (
    c.customer_key AS customer_key, s.place AS order_status_key,
    strftime(order_purchase_timestamp, '%Y%m%d')::INTEGER AS purchase_date_key,
    strftime(order_approved_at, '%Y%m%d')::INTEGER AS approved_date_key,
    strftime(order_delivered_carrier_date, '%Y%m%d')::INTEGER AS delivered_carrier_date_key,
    strftime(order_delivered_customer_date, '%Y%m%d')::INTEGER AS delivered_customer_date_key,
    strftime(order_estimated_delivery_date, '%Y%m%d')::INTEGER AS estimated_delivery_date_key
)
FROM fct_order_items AS f
LEFT JOIN orders_upsert AS o USING (order_id)
LEFT JOIN dim_customers AS c ON c.customer_id = o.customer_id AND c.is_current
LEFT JOIN (SELECT DISTINCT order_status, dense_rank() OVER (ORDER BY order_status) AS place FROM orders_upsert) AS s
    USING (order_status)
