-- Every cell of the dimensions, as text. The calendar's descriptive columns are never null and are left out.
SELECT 'dim_customers' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_customers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'dim_products', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_products)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'dim_sellers', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_sellers)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'dim_order_status', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_order_status)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'dim_payment_type', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_payment_type)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'dim_date', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar_days)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
