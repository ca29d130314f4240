SELECT * FROM silver_order_items WHERE greatest(length(order_id), length(product_id), length(seller_id)) <= 50
