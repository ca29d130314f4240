WITH paid AS (
    SELECT order_id, payment_type, (100 * sum(payment_value))::HUGEINT AS cents
    FROM silver_order_payments WHERE payment_value IS NOT NULL GROUP BY ALL
), weighed AS (
    SELECT *, CASE WHEN sum(worth) OVER (PARTITION BY order_id) > 0 THEN worth ELSE 1 END AS weight
    FROM (SELECT *, (100 * (coalesce(price, 0) + coalesce(freight_value, 0)))::HUGEINT AS worth
          FROM paid LEFT JOIN silver_order_items USING (order_id))
), rounded AS (
    SELECT *, cents * weight // sum(weight) OVER one_sum AS given, cents * weight % sum(weight) OVER one_sum AS lost
    FROM weighed WINDOW one_sum AS (PARTITION BY order_id, payment_type)
), ranked AS (
    SELECT *, cents - sum(given) OVER one_sum AS left_over,
           row_number() OVER (one_sum ORDER BY lost DESC, order_item_id, product_id, seller_id) AS place
    FROM rounded WINDOW one_sum AS (PARTITION BY order_id, payment_type)
)
SELECT order_id, payment_type, order_item_id, product_id, seller_id,
       ((given + (place <= left_over)::INTEGER)::DECIMAL(22,0) * 0.01)::DECIMAL(22,2) AS allocated_value
FROM ranked
