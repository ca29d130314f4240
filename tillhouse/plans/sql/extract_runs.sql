SELECT ingestion_timestamp, row_number() OVER in_time AS run_no, lead(ingestion_timestamp) OVER in_time AS next_run
FROM (SELECT DISTINCT ingestion_timestamp FROM customer_extracts)
WINDOW in_time AS (ORDER BY ingestion_timestamp)
