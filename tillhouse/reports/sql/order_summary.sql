SELECT order_id, customer_id, order_status, order_purchase_timestamp::DATE AS purchase_date, i.*, p.*, r.*,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late
FROM silver_orders AS o,
LATERAL (
    SELECT count(*) AS items, count(DISTINCT seller_id) AS sellers,
           sum(price + freight_value)::DECIMAL(23,2) AS item_value
    FROM silver_order_items WHERE order_id = o.order_id
) AS i,
LATERAL (
    SELECT count(*) AS payments, sum(payment_value)::DECIMAL(22,2) AS paid_value
    FROM silver_order_payments WHERE order_id = o.order_id
) AS p,
LATERAL (
    SELECT count(*) AS reviews, avg(review_score) AS mean_score FROM silver_order_reviews WHERE order_id = o.order_id
) AS r
