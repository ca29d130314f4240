SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_orders.parquet' AS source_file_name
FROM converted_orders AS whole_row
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY whole_row) = 1
