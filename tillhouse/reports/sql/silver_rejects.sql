WITH screened(table_name, key, incomplete, implausible) AS (
    SELECT 'raw_customers', [customer_id], customer_id || customer_unique_id IS NULL, false FROM converted_customers
    UNION ALL SELECT 'raw_orders', [order_id], order_id || customer_id IS NULL, false FROM converted_orders
    UNION ALL SELECT 'raw_order_items', [order_id, order_item_id::VARCHAR, product_id, seller_id],
                     order_id || order_item_id || product_id || seller_id IS NULL, least(price, freight_value, 0) < 0
    FROM converted_order_items
    UNION ALL SELECT 'raw_order_payments', [order_id, payment_sequential::VARCHAR],
                     order_id || payment_sequential IS NULL, least(payment_installments, payment_value, 0) < 0
    FROM converted_order_payments
    UNION ALL SELECT 'raw_order_reviews', [review_id], review_id || order_id IS NULL,
                     coalesce(review_score, 0) NOT BETWEEN 1 AND 5
    FROM converted_order_reviews
    UNION ALL SELECT 'raw_products', [product_id], product_id IS NULL, false FROM converted_products
    UNION ALL SELECT 'raw_sellers', [seller_id], seller_id IS NULL, false FROM converted_sellers
    UNION ALL SELECT 'raw_category_translation', [product_category_name], product_category_name IS NULL, false
    FROM converted_category_translation
)
SELECT *, count(*) AS row_count FROM (
    SELECT table_name,
           CASE WHEN incomplete THEN 'missing_required' WHEN implausible THEN 'out_of_range'
                WHEN row_number() OVER (PARTITION BY table_name, key, incomplete, implausible) > 1 THEN 'duplicate'
                WHEN table_name = 'raw_products' AND key[1] NOT IN (SELECT product_id FROM silver_products)
                    THEN 'out_of_range'
                ELSE 'kept' END AS outcome
    FROM screened
) GROUP BY ALL
