SELECT product_category_name_english,
       (row_number() OVER (category ORDER BY revenue DESC, product_id))::INTEGER AS position,
       product_id, items, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER category, 0)::DOUBLE AS category_share
FROM revenue_by_product WHERE revenue IS NOT NULL
WINDOW category AS (PARTITION BY product_category_name_english)
QUALIFY position <= 10
