SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_order_items.parquet' AS source_file_name
FROM converted_order_items AS whole_row
WHERE order_id || order_item_id || product_id || seller_id IS NOT NULL AND least(price, freight_value, 0) = 0
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id, product_id, seller_id ORDER BY whole_row) = 1
