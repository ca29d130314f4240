-- Every cell of the intermediate models and of the current customers, as text.
WITH fingerprinted AS (
    SELECT *, md5(concat(customer_unique_id, '|', customer_zip_code_prefix, '|', customer_city, '|', customer_state))
           AS customer_attr_hash
    FROM stg_customers
), current_customers AS (
    SELECT * FROM dim_customers WHERE is_current
)
SELECT 'int_customers_deduped' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fingerprinted)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'int_orders_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM int_orders_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'int_products_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM int_products_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'int_order_items_enriched', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM int_order_items_enriched)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'current_customers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM current_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
