SELECT product_id, product_category_name_english, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(price)::DECIMAL(22,2) AS revenue, sum(freight_value)::DECIMAL(22,2) AS freight
FROM sold_items GROUP BY ALL
