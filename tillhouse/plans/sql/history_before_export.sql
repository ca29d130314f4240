-- Each version as it stood before the export, and whether the export has its customer with the same values.
SELECT h.* REPLACE (CASE WHEN dbt_valid_to < TIMESTAMP '2022-01-01' THEN dbt_valid_to END AS dbt_valid_to),
       c.customer_id IS NOT NULL AS present,
       (h.customer_unique_id, h.customer_zip_code_prefix, h.customer_city, h.customer_state) IS NOT DISTINCT FROM
       (c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state) AS confirmed
FROM scd2_backfill AS h LEFT JOIN stg_customers AS c ON c.customer_id = h.customer_id
WHERE dbt_valid_from < TIMESTAMP '2022-01-01'
