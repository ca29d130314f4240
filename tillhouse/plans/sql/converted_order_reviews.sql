SELECT trim(COLUMNS('_id$'), ' '),
       TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('^review_score$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER),
       regexp_replace(trim(COLUMNS('^review_comment_'), ' '), '[[:space:]]+', ' ', 'g'),
       try_strptime(regexp_extract(COLUMNS('_(date|timestamp)$'),
           '^ *(?:0000.*|(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)) *$', 1), '%Y-%m-%d %H:%M:%S')
FROM raw_order_reviews
