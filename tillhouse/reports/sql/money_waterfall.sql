-- Each raw row with the first three steps that it survives, and each cleaned row with the last three.
WITH cleaned(table_name, order_id, amount) AS (
    SELECT 'raw_order_items', order_id, price FROM silver_order_items
    UNION ALL SELECT 'raw_order_payments', order_id, payment_value FROM silver_order_payments
), survivors(table_name, amount, first_step, last_step) AS (
    SELECT 'raw_order_items', price, 1,
           CASE WHEN order_id || order_item_id || product_id || seller_id IS NULL THEN 1
                WHEN price < 0 OR freight_value < 0 THEN 2 ELSE 3 END
    FROM converted_order_items
    UNION ALL
    SELECT 'raw_order_payments', payment_value, 1,
           CASE WHEN order_id || payment_sequential IS NULL THEN 1
                WHEN payment_value < 0 OR payment_installments < 0 THEN 2 ELSE 3 END
    FROM converted_order_payments
    UNION ALL
    SELECT table_name, amount, 4, CASE WHEN customer_id IS NULL THEN 4 WHEN customer_unique_id IS NULL THEN 5 ELSE 6 END
    FROM cleaned LEFT JOIN silver_orders USING (order_id) LEFT JOIN silver_customers USING (customer_id)
), steps AS (
    SELECT unnest(['raw_order_items', 'raw_order_payments']) AS table_name, * FROM (VALUES
        (1, 'exported'), (2, 'complete'), (3, 'in_range'),
        (4, 'deduplicated'), (5, 'known_order'), (6, 'known_customer')
    ) AS named(step_no, step)
)
SELECT steps.*, count(first_step) AS row_count, sum(amount)::DECIMAL(22,2) AS amount
FROM steps LEFT JOIN survivors ON survivors.table_name = steps.table_name AND step_no BETWEEN first_step AND last_step
GROUP BY ALL
