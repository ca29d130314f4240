WITH days AS (
    SELECT full_date, count(DISTINCT order_id) AS orders, coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
    FROM calendar_days LEFT JOIN sold_items ON purchase_date = full_date GROUP BY ALL
), buyers AS (
    SELECT counted_on AS full_date, count(DISTINCT customer_unique_id) AS buyers FROM (
        SELECT customer_unique_id, full_date + unnest(range(28))::INTEGER AS counted_on
        FROM calendar_days JOIN sold_items ON purchase_date = full_date
    ) GROUP BY ALL
)
SELECT days.*, (sum(revenue) OVER (ORDER BY full_date ROWS 6 PRECEDING))::DECIMAL(22,2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DECIMAL(22,2) AS revenue_ytd,
       coalesce(buyers, 0) AS buyers_28d
FROM days LEFT JOIN buyers USING (full_date)
