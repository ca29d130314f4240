SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_sellers.parquet' AS source_file_name
FROM converted_sellers AS whole_row
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY whole_row) = 1
