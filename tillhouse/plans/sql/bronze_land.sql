SELECT source_dir, table_name,
       CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'empty' ELSE 'landed' END AS status,
       nullif(size_bytes, 0) AS size_bytes
FROM delivered_files
