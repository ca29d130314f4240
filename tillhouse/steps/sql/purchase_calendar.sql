SELECT full_date, count(order_id) AS orders
FROM (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM purchase_days
)
LEFT JOIN purchase_days USING (full_date)
GROUP BY full_date
