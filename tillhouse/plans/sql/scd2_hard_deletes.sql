WITH seen AS (SELECT * FROM cleaned_extracts JOIN extract_runs USING (ingestion_timestamp))
SELECT seen.customer_id, seen.next_run AS deleted_at, seen.customer_unique_id,
       min(later.ingestion_timestamp) AS returned_at,
       coalesce(min(later.run_no) - 1, (SELECT count(*) FROM extract_runs)) - seen.run_no AS runs_absent
FROM seen LEFT JOIN seen AS later ON later.customer_id = seen.customer_id AND later.run_no > seen.run_no
GROUP BY seen.customer_id, seen.next_run, seen.customer_unique_id, seen.run_no
HAVING runs_absent > 0
