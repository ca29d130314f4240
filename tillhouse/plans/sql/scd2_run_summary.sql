WITH seen AS (
    SELECT run_no, customer_id, min(run_no) OVER (PARTITION BY customer_id) AS first_run,
           [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS tracked
    FROM cleaned_extracts JOIN extract_runs USING (ingestion_timestamp)
), compared AS (
    SELECT * FROM seen
    FULL JOIN (SELECT run_no + 1 AS run_no, customer_id, tracked AS previous FROM seen) USING (run_no, customer_id)
)
SELECT ingestion_timestamp AS run_ts,
       count(*) FILTER (first_run = run_no) AS new_customers,
       count(*) FILTER (first_run < run_no AND previous IS NULL) AS returned,
       count(tracked) FILTER (previous IS NOT NULL AND tracked IS DISTINCT FROM previous) AS changed,
       count(tracked) FILTER (tracked IS NOT DISTINCT FROM previous) AS unchanged,
       count(previous) FILTER (tracked IS NULL) AS deleted,
       count(tracked) AS open_versions
FROM extract_runs LEFT JOIN compared USING (run_no)
GROUP BY ALL
