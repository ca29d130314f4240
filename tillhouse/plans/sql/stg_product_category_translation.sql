SELECT * FROM silver_category_translation
