SELECT * EXCLUDE (present, confirmed)
       REPLACE (coalesce(dbt_valid_to, CASE WHEN NOT confirmed THEN TIMESTAMP '2022-01-01' END) AS dbt_valid_to)
FROM history_before_export
UNION ALL
SELECT *, ingestion_timestamp, NULL FROM stg_customers
WHERE customer_id NOT IN (SELECT customer_id FROM history_before_export WHERE dbt_valid_to IS NULL AND confirmed)
