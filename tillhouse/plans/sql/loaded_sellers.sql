SELECT * FROM silver_sellers
WHERE greatest(length(seller_id) - 50, length(seller_zip_code_prefix) - 20, length(seller_city) - 100,
               length(seller_state) - 5) <= 0
