SELECT a.customer_state AS from_state, b.customer_state AS to_state, count(*) AS moves,
       count(DISTINCT a.customer_id) AS customers, max(b.effective_date) AS last_moved_at
FROM dim_customers AS a JOIN dim_customers AS b ON a.customer_id = b.customer_id AND a.end_date = b.effective_date
WHERE (a.customer_zip_code_prefix, a.customer_city, a.customer_state)
    IS DISTINCT FROM (b.customer_zip_code_prefix, b.customer_city, b.customer_state)
GROUP BY ALL
