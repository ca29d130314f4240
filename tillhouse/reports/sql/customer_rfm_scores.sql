SELECT customer_unique_id, (DATE '2022-01-01' - last_purchase_date)::INTEGER AS recency_days, orders, spend,
       (1 + 5 * (rank() OVER (ORDER BY last_purchase_date) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customer_behaviour WHERE last_purchase_date IS NOT NULL AND spend IS NOT NULL
