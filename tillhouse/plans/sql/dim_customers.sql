SELECT md5(customer_id || strftime(dbt_valid_from, '-%Y-%m-%d %H:%M:%S')) AS customer_key, COLUMNS('^customer_'),
       dbt_valid_from AS effective_date, dbt_valid_to AS end_date, dbt_valid_to IS NULL AS is_current
FROM customers_snapshot
