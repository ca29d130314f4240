SELECT model AS table_name, count(*) FILTER (column_name = key) AS row_count,
       count(DISTINCT value) FILTER (column_name = key) AS distinct_keys,
       count(column_name) FILTER (value IS NULL) AS null_values,
       sum(CASE WHEN column_name = measure THEN value END::DECIMAL(13,2))::DECIMAL(23,2) AS measure_total
FROM (VALUES
    ('dim_customers', 'customer_key', NULL), ('dim_products', 'product_key', NULL), ('dim_sellers', 'seller_key', NULL),
    ('dim_order_status', 'order_status_key', NULL), ('dim_payment_type', 'payment_type_key', NULL),
    ('dim_date', 'date_key', NULL), ('fct_order_items', 'order_item_fact_key', 'total_item_value'),
    ('fct_order_payments', 'order_payment_fact_key', 'payment_value'),
    ('fct_order_reviews', 'order_review_fact_key', 'review_score')
) AS marts(model, key, measure)
LEFT JOIN (SELECT * FROM dimension_cells UNION ALL SELECT * FROM fact_cells) USING (model)
GROUP BY model
