SELECT DISTINCT dense_rank() OVER (ORDER BY customer_city) AS city_key, customer_city
FROM silver_customers WHERE customer_city IS NOT NULL
