SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_products.parquet' AS source_file_name
FROM (
    SELECT * FROM converted_products AS whole_row
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY whole_row) = 1
)
WHERE least(*COLUMNS('_(lenght|qty|g|cm)$'), 0) = 0
