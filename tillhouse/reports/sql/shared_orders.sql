-- For each ordered pair of products, a product and itself included, the orders that hold both.
WITH members AS (SELECT DISTINCT order_id, product_id FROM silver_order_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both
FROM members AS a JOIN members AS b USING (order_id) GROUP BY ALL
