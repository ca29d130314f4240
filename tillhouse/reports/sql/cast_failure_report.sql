WITH typed_columns AS (
    SELECT replace(view_name, 'stg_', 'raw_') AS table_name, column_name, column_type FROM staging_columns
    WHERE column_type <> 'VARCHAR' AND column_name <> 'ingestion_timestamp'
), judged AS (
    SELECT table_name, column_name, nullif(trim(value, ' '), '') AS text, count(raw_cells.table_name) AS n,
           CASE column_type
               WHEN 'INTEGER' THEN TRY_CAST(trunc(TRY_CAST(regexp_extract(value,
                   '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER)
                   IS NOT NULL
               WHEN 'TIMESTAMP' THEN try_strptime(regexp_extract(value,
                   '^ *(?:0000.*|(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)) *$', 1), '%Y-%m-%d %H:%M:%S')
                   IS NOT NULL
               ELSE TRY_CAST(regexp_extract(value,
                   '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(12,2))
                   IS NOT NULL
           END AS converts
    FROM typed_columns LEFT JOIN raw_cells USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(if(text IS NULL, n, 0))::BIGINT AS missing,
       sum(if(converts, n, 0))::BIGINT AS converted, sum(n)::BIGINT - missing - converted AS failed,
       first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND NOT converts) AS example
FROM judged GROUP BY table_name, column_name
