SELECT * FROM silver_customers
WHERE greatest(length(customer_id) - 50, length(customer_unique_id) - 50, length(customer_zip_code_prefix) - 20,
               length(customer_city) - 100, length(customer_state) - 5) <= 0
