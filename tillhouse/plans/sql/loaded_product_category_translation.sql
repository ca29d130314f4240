SELECT * FROM silver_category_translation
WHERE greatest(length(product_category_name), length(product_category_name_english)) <= 100
