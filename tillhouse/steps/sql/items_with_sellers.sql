SELECT order_id, order_item_id, product_id, COLUMNS('^seller_') FROM int_order_items_enriched
