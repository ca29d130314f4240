-- Every cleaned review beside its order's purchase time and how the delivery went.
SELECT review_id, order_id, review_score, order_purchase_timestamp,
       CASE WHEN customer_id IS NULL THEN 'unknown_order'
            WHEN order_delivered_customer_date IS NULL THEN 'undelivered'
            WHEN order_estimated_delivery_date IS NULL THEN 'no_estimate'
            ELSE ['early', 'on_day', 'late'][
                2 + sign(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)]
       END AS delivery_outcome
FROM silver_order_reviews LEFT JOIN silver_orders USING (order_id)
