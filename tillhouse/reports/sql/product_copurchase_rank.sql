WITH RECURSIVE links AS (
    SELECT *, orders_both / sum(orders_both) OVER (PARTITION BY product_a) AS share
    FROM shared_orders WHERE product_a <> product_b
), products AS (
    SELECT product_a AS product_id, count(*) - 1 AS neighbours, count(*) OVER () AS n
    FROM shared_orders GROUP BY product_a
), ranks AS (
    SELECT 0 AS step, *, 1 / n AS score FROM products
    UNION ALL
    SELECT step + 1, product_id, neighbours, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(neighbours = 0, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT product_b AS product_id, sum(score * share) AS received
        FROM ranks JOIN links ON product_a = product_id GROUP BY product_b
    ) USING (product_id)
    WHERE step < 10
)
SELECT product_id, neighbours, score FROM ranks WHERE step = 10
