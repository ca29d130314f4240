SELECT *, TIMESTAMP '2022-01-01' AS ingestion_timestamp, 'raw_order_reviews.parquet' AS source_file_name
FROM converted_order_reviews AS whole_row
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY whole_row) = 1
