SELECT customer_id, effective_date AS dbt_valid_from, end_date AS dbt_valid_to, is_current FROM dim_customers
