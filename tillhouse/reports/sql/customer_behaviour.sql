SELECT customer_unique_id, count(DISTINCT order_id) AS orders, sum(price + freight_value)::DECIMAL(23,2) AS spend,
       min(purchase_date) AS first_purchase_date, max(purchase_date) AS last_purchase_date,
       orders > 1 AS is_repeat_buyer
FROM sold_items WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
