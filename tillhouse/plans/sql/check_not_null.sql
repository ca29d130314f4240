WITH facts AS (
    SELECT 'fct_order_items' AS model, order_item_fact_key AS fact_key, * FROM fct_order_items
    UNION ALL BY NAME
    SELECT 'fct_order_payments' AS model, order_payment_fact_key AS fact_key, * FROM fct_order_payments
    UNION ALL BY NAME
    SELECT 'fct_order_reviews' AS model, order_review_fact_key AS fact_key, * FROM fct_order_reviews
)
SELECT model, column_name, fact_key, order_id
FROM (SELECT COLUMNS(*)::VARCHAR FROM facts) UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_key, order_status_key, purchase_date_key, payment_type_key, payment_installments, payment_value
))
WHERE value IS NULL AND (model = 'fct_order_payments' OR column_name NOT LIKE 'payment%')
