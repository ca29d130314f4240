SELECT DISTINCT product_id FROM silver_order_items
