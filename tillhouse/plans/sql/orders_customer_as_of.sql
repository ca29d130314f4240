SELECT order_id, o.customer_id, v.customer_key, v.customer_city, v.customer_state, current_customer_key,
       CASE WHEN first_seen IS NULL THEN 'unknown_customer'
            WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time'
            WHEN v.customer_key IS NOT NULL THEN 'matched'
            WHEN order_purchase_timestamp < first_seen THEN 'before_history'
            ELSE 'deleted' END AS match_status
FROM silver_orders AS o
LEFT JOIN (
    SELECT customer_id, min(effective_date) AS first_seen, max(customer_key) FILTER (is_current) AS current_customer_key
    FROM dim_customers GROUP BY ALL
) USING (customer_id)
LEFT JOIN dim_customers AS v ON v.customer_id = o.customer_id AND v.effective_date <= order_purchase_timestamp
    AND order_purchase_timestamp < coalesce(v.end_date, TIMESTAMP 'infinity')
