-- Among a customer's rows with equal values, consecutive runs have the same distance between run and row number.
SELECT COLUMNS('^customer_'), min(ingestion_timestamp) AS ingestion_timestamp,
       first(source_file_name ORDER BY run_no) AS source_file_name,
       min(ingestion_timestamp) AS dbt_valid_from, last(next_run ORDER BY run_no) AS dbt_valid_to
FROM (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
        ORDER BY run_no
    ) AS series
    FROM cleaned_extracts JOIN extract_runs USING (ingestion_timestamp)
)
GROUP BY 1, 2, 3, 4, 5, series
