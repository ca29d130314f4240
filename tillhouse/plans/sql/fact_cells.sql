-- Every cell of the facts, as text.
SELECT 'fct_order_items' AS model, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_order_items)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'fct_order_payments', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_order_payments)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
UNION ALL
SELECT 'fct_order_reviews', *
FROM (SELECT COLUMNS(*)::VARCHAR FROM fct_order_reviews)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
