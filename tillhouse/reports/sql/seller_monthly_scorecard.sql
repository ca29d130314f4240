WITH dated AS (
    SELECT *, date_trunc('month', purchase_date)::DATE AS purchase_month FROM sold_items WHERE purchase_date IS NOT NULL
), months AS (
    SELECT seller_id, purchase_month, count(DISTINCT order_id) AS orders,
           coalesce(sum(price), 0)::DECIMAL(22,2) AS revenue
    FROM dated GROUP BY ALL
), scores AS (
    SELECT seller_id, purchase_month, count(review_id) AS reviews, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, purchase_month, order_id FROM dated)
    LEFT JOIN silver_order_reviews USING (order_id)
    GROUP BY ALL
)
SELECT m.*, rank() OVER (PARTITION BY m.purchase_month ORDER BY m.revenue DESC) AS revenue_rank,
       p.revenue AS previous_revenue, reviews, mean_score
FROM months AS m JOIN scores USING (seller_id, purchase_month)
LEFT JOIN months AS p ON p.seller_id = m.seller_id AND p.purchase_month + INTERVAL 1 MONTH = m.purchase_month
