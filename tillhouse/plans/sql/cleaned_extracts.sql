SELECT * FROM converted_extracts AS whole_row
QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_timestamp ORDER BY whole_row) = 1
