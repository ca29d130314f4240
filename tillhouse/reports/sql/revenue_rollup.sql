SELECT ['month', 'year', 'all'][1 + grouping(purchase_year) + grouping(purchase_month)] AS time_level,
       grouping(category) = 0 AS by_category, grouping(customer_state) = 0 AS by_state,
       purchase_year, purchase_month, category, customer_state, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(22,2) AS revenue, sum(freight_value)::DECIMAL(22,2) AS freight
FROM (
    SELECT *, year(purchase_date)::INTEGER AS purchase_year, month(purchase_date)::INTEGER AS purchase_month,
           product_category_name_english AS category
    FROM sold_items
)
GROUP BY ROLLUP (purchase_year, purchase_month), CUBE (category, customer_state)
HAVING count(*) > 0
