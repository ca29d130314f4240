SELECT md5(order_id || '-' || order_item_id) AS order_item_fact_key, order_id, order_item_id,
       customer_key, product_key, seller_key, order_status_key, purchase_date_key, approved_date_key,
       strftime(shipping_limit_date, '%Y%m%d')::INTEGER AS shipping_limit_date_key, COLUMNS('deliver.*_date_key'),
       price, freight_value, price + freight_value AS total_item_value, 1 AS item_count
FROM stg_order_items
LEFT JOIN keyed_orders USING (order_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN dim_sellers USING (seller_id)
