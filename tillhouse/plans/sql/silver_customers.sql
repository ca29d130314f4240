SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_customers.parquet' AS source_file_name
FROM converted_customers AS whole_row
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY whole_row) = 1
