SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_order_payments.parquet' AS source_file_name
FROM converted_order_payments AS whole_row
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND least(payment_installments, payment_value, 0) = 0
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY whole_row) = 1
