SELECT order_id, order_item_id, product_key, seller_key FROM fct_order_items
