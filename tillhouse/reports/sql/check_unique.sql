WITH keyed(table_name, column_name, cells) AS (
    SELECT 'raw_customers', 'customer_id', [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_orders', 'order_id', [*COLUMNS(*)] FROM raw_orders
    UNION ALL SELECT 'raw_order_reviews', 'review_id', [*COLUMNS(*)] FROM raw_order_reviews
    UNION ALL SELECT 'raw_products', 'product_id', [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'raw_sellers', 'seller_id', [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'raw_category_translation', 'product_category_name', [*COLUMNS(*)] FROM raw_category_translation
)
SELECT table_name, column_name, trimmed[1] AS key_value, count(*) AS n_records, count(DISTINCT trimmed) AS n_variants
FROM (SELECT *, [trim(cell, ' ') FOR cell IN cells] AS trimmed FROM keyed)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING n_records > 1
