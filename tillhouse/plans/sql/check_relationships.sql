SELECT 'stg_orders' AS model, 'customer_id' AS column_name, 'stg_customers' AS parent_model,
       customer_id AS missing_value, order_id
FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
UNION ALL SELECT 'stg_order_items', 'order_id', 'stg_orders', order_id, order_id
FROM stg_order_items ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'stg_order_items', 'product_id', 'stg_products', product_id, order_id
FROM stg_order_items ANTI JOIN stg_products USING (product_id)
UNION ALL SELECT 'stg_order_items', 'seller_id', 'stg_sellers', seller_id, order_id
FROM stg_order_items ANTI JOIN stg_sellers USING (seller_id)
UNION ALL SELECT 'stg_order_payments', 'order_id', 'stg_orders', order_id, order_id
FROM stg_order_payments ANTI JOIN stg_orders USING (order_id)
UNION ALL SELECT 'stg_order_reviews', 'order_id', 'stg_orders', order_id, order_id
FROM stg_order_reviews ANTI JOIN stg_orders USING (order_id)
