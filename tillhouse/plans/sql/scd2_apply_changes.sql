SELECT * EXCLUDE (present, confirmed) FROM history_before_export WHERE NOT present
UNION ALL
SELECT * FROM customers_snapshot SEMI JOIN stg_customers USING (customer_id)
