SELECT trim(COLUMNS('_(id|prefix)$'), ' '),
       regexp_replace(trim(seller_city, ' '), '[[:space:]]+', ' ', 'g') AS seller_city,
       upper(trim(seller_state, ' ')) AS seller_state
FROM raw_sellers
