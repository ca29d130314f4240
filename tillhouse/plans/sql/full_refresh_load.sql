SELECT table_name, row_count AS loaded_rows,
       (SELECT count(*) FROM staging_cells WHERE model || '_raw' = table_name AND column_name = 'source_file_name')
           - row_count AS rejected_rows
FROM warehouse_export
