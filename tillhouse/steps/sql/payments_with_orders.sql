SELECT * EXCLUDE (ingestion_timestamp, source_file_name)
FROM silver_order_payments LEFT JOIN silver_orders USING (order_id)
