SELECT order_id, (sum(amount) FILTER (is_item))::DECIMAL(23,2) AS billed,
       (sum(amount) FILTER (NOT is_item))::DECIMAL(23,2) AS paid, (paid - billed)::DECIMAL(23,2) AS difference,
       CASE WHEN NOT bool_or(is_item) THEN 'no_items' WHEN bool_and(is_item) THEN 'no_payments'
            WHEN count(amount) < count(*) THEN 'unknown_amount'
            WHEN difference > 0 THEN 'overpaid' WHEN difference < 0 THEN 'underpaid' END AS finding
FROM (
    SELECT order_id, true AS is_item, price + freight_value AS amount FROM silver_order_items
    UNION ALL SELECT order_id, false, payment_value FROM silver_order_payments
)
GROUP BY order_id HAVING finding IS NOT NULL
