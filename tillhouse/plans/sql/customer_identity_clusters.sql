WITH RECURSIVE ties AS (
    SELECT DISTINCT customer_id, nullif(customer_unique_id, '') AS person FROM dim_customers
), reach(customer_id, other) AS (
    SELECT customer_id, customer_id FROM ties
    UNION
    SELECT reach.customer_id, b.customer_id
    FROM reach JOIN ties AS a ON a.customer_id = reach.other JOIN ties AS b ON b.person = a.person
), members AS (SELECT customer_id, min(other) AS cluster_id FROM reach GROUP BY ALL)
SELECT DISTINCT customer_id, cluster_id,
       count(DISTINCT customer_id) OVER cluster AS accounts, count(DISTINCT person) OVER cluster AS persons
FROM members JOIN ties USING (customer_id)
WINDOW cluster AS (PARTITION BY cluster_id)
