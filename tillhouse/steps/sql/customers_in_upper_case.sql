SELECT * REPLACE (upper(customer_state) AS customer_state) FROM raw_customers
