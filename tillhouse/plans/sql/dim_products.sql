SELECT md5(product_id) AS product_key, * EXCLUDE (ingestion_timestamp, source_file_name) FROM int_products_enriched
