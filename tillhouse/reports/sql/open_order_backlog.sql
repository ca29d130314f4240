SELECT full_date, count(order_id) AS open_orders,
       count(*) FILTER (order_delivered_carrier_date::DATE <= full_date) AS in_transit,
       count(*) FILTER (order_estimated_delivery_date::DATE < full_date) AS overdue
FROM calendar_days
LEFT JOIN (SELECT * FROM silver_orders WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable'))
    ON order_purchase_timestamp::DATE <= full_date
    AND full_date < coalesce(order_delivered_customer_date::DATE, DATE 'infinity')
GROUP BY full_date
