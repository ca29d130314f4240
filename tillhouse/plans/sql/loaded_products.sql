SELECT * FROM silver_products WHERE greatest(length(product_id) - 50, length(product_category_name) - 100) <= 0
