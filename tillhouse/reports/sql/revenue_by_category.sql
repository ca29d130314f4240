SELECT product_category_name_english, year(full_date)::INTEGER AS purchase_year, count(*) AS items,
       count(DISTINCT order_id) AS orders, sum(price)::DECIMAL(22,2) AS revenue,
       sum(freight_value)::DECIMAL(22,2) AS freight
FROM sold_items LEFT JOIN calendar_days ON full_date = purchase_date
GROUP BY ALL
