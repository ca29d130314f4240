-- Every cell of the staging models, as text.
SELECT 'stg_customers' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_orders', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_order_items', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_order_payments', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_order_reviews', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_sellers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'stg_product_category_translation', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_product_category_translation)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
