SELECT source_dir, table_name, file_name, size_bytes IS NOT NULL AS present, coalesce(size_bytes, 0) > 0 AS usable
FROM delivered_files
