SELECT COLUMNS('^customer_'),
       md5(concat(customer_unique_id, '|', customer_zip_code_prefix, '|', customer_city, '|', customer_state))
           AS customer_attr_hash
FROM silver_customers
