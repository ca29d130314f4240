SELECT year(full_date)::INTEGER AS year_number, dayname(full_date) AS day_name, order_status, seller_state,
       count(*) AS items, sum(price)::DECIMAL(22,2) AS revenue, sum(freight_value)::DECIMAL(22,2) AS freight
FROM sold_items
LEFT JOIN silver_sellers USING (seller_id)
LEFT JOIN calendar_days ON full_date = purchase_date
GROUP BY ALL
