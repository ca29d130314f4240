SELECT COLUMNS('_id$'), md5(order_id || '-' || order_item_id) AS order_item_fact_key FROM silver_order_items
