SELECT product_id, product_category_name, product_category_name_english, p.* EXCLUDE (product_id, product_category_name)
FROM stg_products AS p LEFT JOIN stg_product_category_translation USING (product_category_name)
