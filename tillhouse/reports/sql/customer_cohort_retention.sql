WITH purchases AS (
    SELECT customer_unique_id, order_purchase_timestamp AS purchased,
           date_trunc('month', min(purchased) OVER (PARTITION BY customer_unique_id))::DATE AS cohort_month
    FROM silver_orders JOIN silver_customers USING (customer_id) WHERE purchased IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, purchased)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_customers, count(*) AS orders, cohort_size,
       active_customers / cohort_size AS retention
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_size FROM purchases GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
