-- The name, type and position of each column of the staging models.
SELECT 'stg_customers' AS view_name, column_name, column_type, (row_number() OVER ())::INTEGER AS position
FROM (DESCRIBE FROM stg_customers)
UNION ALL
SELECT 'stg_orders', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_orders)
UNION ALL
SELECT 'stg_order_items', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_order_items)
UNION ALL
SELECT 'stg_order_payments', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_order_payments)
UNION ALL
SELECT 'stg_order_reviews', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_order_reviews)
UNION ALL
SELECT 'stg_products', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_products)
UNION ALL
SELECT 'stg_sellers', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_sellers)
UNION ALL
SELECT 'stg_product_category_translation', column_name, column_type, (row_number() OVER ())::INTEGER
FROM (DESCRIBE FROM stg_product_category_translation)
