-- The eight expected files of each delivery, with the size of those that are there.
SELECT * FROM (
    SELECT *, table_name || '.csv' AS file_name FROM (
        SELECT DISTINCT source_dir, unnest(['customers', 'orders', 'order_items', 'order_payments', 'order_reviews',
                                            'products', 'sellers', 'product_category_name_translation']) AS table_name
        FROM source_lines
    )
) LEFT JOIN (
    SELECT source_dir, file_name, if(max(line_text) = '', 0, sum(strlen(line_text) + 1))::BIGINT AS size_bytes
    FROM source_lines GROUP BY ALL
) USING (source_dir, file_name)
