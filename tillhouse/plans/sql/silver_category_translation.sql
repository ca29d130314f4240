SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_category_translation.parquet' AS source_file_name
FROM converted_category_translation AS whole_row
WHERE product_category_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_category_name ORDER BY whole_row) = 1
