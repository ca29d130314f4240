SELECT DISTINCT ON (customer_id, ingestion_timestamp)
       * EXCLUDE (source_file_name), ingestion_timestamp::DATE AS record_effective_date, source_file_name,
       md5(concat(customer_unique_id, '|', customer_zip_code_prefix, '|', customer_city, '|', customer_state))
           AS customer_attr_hash
FROM converted_extracts AS whole_row
ORDER BY source_file_name DESC NULLS FIRST, whole_row
