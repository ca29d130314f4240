SELECT order_id, order_purchase_timestamp::DATE AS full_date FROM silver_orders
