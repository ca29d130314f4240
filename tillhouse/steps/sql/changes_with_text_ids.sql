SELECT * REPLACE (change_id::VARCHAR AS change_id) FROM order_changes
