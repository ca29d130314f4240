WITH winners AS (
    SELECT * EXCLUDE (ingestion_timestamp) FROM converted_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
), applied AS (
    SELECT * FROM winners
    WHERE changed_at >= TIMESTAMP '2022-01-01' OR order_id NOT IN (SELECT order_id FROM silver_orders)
)
SELECT * EXCLUDE (ingestion_timestamp, source_file_name) FROM silver_orders ANTI JOIN applied USING (order_id)
UNION ALL BY NAME
SELECT * FROM applied
