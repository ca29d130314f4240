SELECT trim(COLUMNS('_(id|score)$'), ' '),
       regexp_replace(trim(COLUMNS('^review_comment_'), ' '), '[[:space:]]+', ' ', 'g'),
       trim(COLUMNS('_(date|timestamp)$'), ' ')
FROM raw_order_reviews
