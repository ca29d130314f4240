SELECT table_name, coalesce(sum(row_count), 0)::BIGINT AS raw_rows,
       coalesce(sum(row_count) FILTER (outcome = 'kept'), 0)::BIGINT AS clean_rows
FROM unnest(['raw_customers', 'raw_orders', 'raw_order_items', 'raw_order_payments', 'raw_order_reviews',
             'raw_products', 'raw_sellers', 'raw_category_translation']) AS tables(table_name)
LEFT JOIN silver_rejects USING (table_name)
GROUP BY table_name
