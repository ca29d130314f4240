SELECT DISTINCT dense_rank() OVER (ORDER BY order_status) AS order_status_key, order_status
FROM stg_orders WHERE order_status IS NOT NULL
