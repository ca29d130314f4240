SELECT DISTINCT ON (customer_id, ingestion_timestamp) * FROM customer_extracts AS whole_row
ORDER BY source_file_name DESC NULLS FIRST, whole_row
