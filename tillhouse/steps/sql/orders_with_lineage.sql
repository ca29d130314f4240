SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_orders.parquet' AS source_file_name FROM raw_orders
