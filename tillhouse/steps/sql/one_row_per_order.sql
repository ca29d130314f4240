SELECT unnest(min(whole_row)), count(*) AS raw_rows FROM converted_orders AS whole_row GROUP BY order_id
