-- Every cleaned item beside its order, current customer and English category.
SELECT * EXCLUDE (ingestion_timestamp, source_file_name), order_purchase_timestamp::DATE AS purchase_date
FROM silver_order_items
LEFT JOIN silver_orders USING (order_id)
LEFT JOIN silver_customers USING (customer_id)
LEFT JOIN dim_products USING (product_id)
