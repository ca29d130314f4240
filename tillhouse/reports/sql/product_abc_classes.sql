SELECT * EXCLUDE (total), cumulative_revenue::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (cumulative_revenue - revenue) * 100 < total * 80 THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, revenue, row_number() OVER best_first AS position,
           (sum(revenue) OVER best_first)::DECIMAL(22,2) AS cumulative_revenue, sum(revenue) OVER () AS total
    FROM revenue_by_product WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
