SELECT seller_id, seller_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(22,2) AS revenue, count(order_delivered_carrier_date - shipping_limit_date) AS handed_items,
       count(*) FILTER (order_delivered_carrier_date::DATE > shipping_limit_date::DATE) AS late_items,
       late_items / nullif(handed_items, 0) AS late_share
FROM sold_items LEFT JOIN silver_sellers USING (seller_id)
GROUP BY seller_id, seller_state
