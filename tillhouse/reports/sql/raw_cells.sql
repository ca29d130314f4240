-- Every cell of the raw tables.
SELECT 'raw_customers' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_orders', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_order_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_order_payments', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_order_reviews', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_sellers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'raw_category_translation', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_category_translation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
