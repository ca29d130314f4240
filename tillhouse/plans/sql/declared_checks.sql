-- Every check with its suite, and for a relationship the column that must hold its values.
WITH facts(model, days) AS (VALUES
    ('fct_order_items',
     ['purchase', 'approved', 'shipping_limit', 'delivered_carrier', 'delivered_customer', 'estimated_delivery']),
    ('fct_order_payments', ['purchase', 'approved']),
    ('fct_order_reviews', ['purchase', 'delivered_customer', 'review_creation', 'review_answer'])
), own_columns(suite, model, keys, not_null) AS (VALUES
    ('staging', 'stg_customers', ['customer_id'], ['customer_unique_id']),
    ('staging', 'stg_orders', ['order_id'], ['customer_id']),
    ('staging', 'stg_order_items', [], ['order_id', 'order_item_id', 'product_id', 'seller_id']),
    ('staging', 'stg_order_payments', [], ['order_id', 'payment_sequential']),
    ('staging', 'stg_order_reviews', ['review_id'], ['order_id']),
    ('staging', 'stg_products', ['product_id'], []),
    ('staging', 'stg_sellers', ['seller_id'], []),
    ('staging', 'stg_product_category_translation', ['product_category_name'], []),
    ('intermediate', 'int_customers_deduped', [], ['customer_id', 'customer_attr_hash', 'ingestion_timestamp']),
    ('intermediate', 'int_orders_enriched', ['order_id'], ['customer_id', 'order_status']),
    ('intermediate', 'int_products_enriched', ['product_id'], []),
    ('intermediate', 'int_order_items_enriched', [],
     ['order_id', 'order_item_id', 'product_id', 'seller_id', 'total_item_value']),
    ('dimensions', 'dim_customers', ['customer_key'], ['customer_id', 'effective_date', 'is_current']),
    ('dimensions', 'dim_products', ['product_key', 'product_id'], []),
    ('dimensions', 'dim_sellers', ['seller_key', 'seller_id'], []),
    ('dimensions', 'dim_order_status', ['order_status_key', 'order_status'], []),
    ('dimensions', 'dim_payment_type', ['payment_type_key', 'payment_type'], []),
    ('dimensions', 'dim_date', ['date_key', 'full_date'], []),
    ('facts', 'fct_order_items', ['order_item_fact_key'], ['item_count']),
    ('facts', 'fct_order_payments', ['order_payment_fact_key'],
     ['payment_sequential', 'payment_type_key', 'payment_installments', 'payment_value', 'payment_count']),
    ('facts', 'fct_order_reviews', ['order_review_fact_key'], ['review_id', 'review_score', 'has_review_comment']),
    ('advisories', 'current_customers', [], ['customer_state']),
    ('advisories', 'stg_product_category_translation', ['product_category_name_english'], []),
    ('advisories', 'dim_sellers', [], ['seller_state']),
    ('advisories', 'fct_order_items', [], ['product_key', 'seller_key'])
    UNION ALL
    SELECT 'facts', model, [], ['order_id', 'customer_key', 'order_status_key', 'purchase_date_key'] FROM facts
), links(suite, model, column_name, parent) AS (VALUES
    ('staging', 'stg_orders', 'customer_id', 'stg_customers'),
    ('staging', 'stg_order_items', 'order_id', 'stg_orders'),
    ('staging', 'stg_order_items', 'product_id', 'stg_products'),
    ('staging', 'stg_order_items', 'seller_id', 'stg_sellers'),
    ('staging', 'stg_order_payments', 'order_id', 'stg_orders'),
    ('staging', 'stg_order_reviews', 'order_id', 'stg_orders'),
    ('facts', 'fct_order_payments', 'payment_type_key', 'dim_payment_type'),
    ('advisories', 'stg_customers', 'customer_id', 'current_customers'),
    ('advisories', 'stg_orders', 'order_id', 'stg_order_items'),
    ('advisories', 'stg_products', 'product_category_name', 'stg_product_category_translation'),
    ('advisories', 'fct_order_items', 'product_key', 'dim_products'),
    ('advisories', 'fct_order_items', 'seller_key', 'dim_sellers')
    UNION ALL
    SELECT 'facts', model, 'customer_key', 'dim_customers' FROM facts
    UNION ALL
    SELECT 'facts', model, 'order_status_key', 'dim_order_status' FROM facts
)
SELECT suite, model, column_name, 'relationships' AS check_name, parent, column_name AS parent_column FROM links
UNION ALL
SELECT 'facts', model, unnest(days) || '_date_key', 'relationships', 'dim_date', 'date_key' FROM facts
UNION ALL
SELECT suite, model, unnest(keys || not_null), 'not_null', NULL, NULL FROM own_columns
UNION ALL
SELECT suite, model, unnest(keys), 'unique', NULL, NULL FROM own_columns
UNION ALL
VALUES ('advisories', 'current_customers', 'customer_id', 'unique', NULL, NULL),
       ('advisories', 'stg_order_reviews', 'order_id', 'unique', NULL, NULL)
