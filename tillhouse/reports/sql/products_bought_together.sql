SELECT *, orders_both * (SELECT count(DISTINCT order_id) FROM silver_order_items) / (orders_a * orders_b) AS lift
FROM shared_orders
JOIN (SELECT product_a, orders_both AS orders_a FROM shared_orders WHERE product_a = product_b) USING (product_a)
JOIN (SELECT product_b, orders_both AS orders_b FROM shared_orders WHERE product_a = product_b) USING (product_b)
WHERE product_a < product_b AND orders_both >= 2
