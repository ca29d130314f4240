SELECT trim(COLUMNS('_(id|prefix)$'), ' '),
       regexp_replace(trim(customer_city, ' '), '[[:space:]]+', ' ', 'g') AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state,
       ingestion_timestamp, source_file_name
FROM customer_extracts
WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
