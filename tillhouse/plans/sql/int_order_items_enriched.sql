SELECT order_id, order_item_id, o.* EXCLUDE (order_id, ingestion_timestamp, source_file_name),
       product_id, product_category_name, product_category_name_english,
       seller_id, s.* EXCLUDE (seller_id, ingestion_timestamp, source_file_name),
       shipping_limit_date, price, freight_value, price + freight_value AS total_item_value,
       i.ingestion_timestamp, i.source_file_name
FROM stg_order_items AS i
LEFT JOIN stg_orders AS o USING (order_id)
LEFT JOIN dim_products USING (product_id)
LEFT JOIN stg_sellers AS s USING (seller_id)
