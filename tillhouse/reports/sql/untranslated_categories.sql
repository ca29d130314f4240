SELECT product_category_name,
       if(product_category_name IN (SELECT product_category_name FROM silver_category_translation),
          'null_translation', 'not_listed') AS reason,
       count(DISTINCT product_id) AS products, count(order_id) AS items, sum(price)::DECIMAL(22,2) AS revenue
FROM dim_products LEFT JOIN silver_order_items USING (product_id)
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NULL
GROUP BY product_category_name
