SELECT seller_state, customer_state, count(*) AS shipments, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, avg(is_late::INTEGER) AS late_share
FROM (
    SELECT DISTINCT order_id, seller_id, seller_state, customer_state,
           (order_delivered_customer_date::DATE - purchase_date)::INTEGER AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM sold_items LEFT JOIN silver_sellers USING (seller_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
GROUP BY seller_state, customer_state
