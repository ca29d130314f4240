SELECT trim(order_id, ' ') AS order_id,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('^order_item_id$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER),
       trim(COLUMNS('^(product|seller)_id$'), ' '),
       try_strptime(regexp_extract(shipping_limit_date,
           '^ *(?:0000.*|(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)) *$', 1), '%Y-%m-%d %H:%M:%S') AS shipping_limit_date,
       TRY_CAST(regexp_extract(COLUMNS('^(price|freight_value)$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(12,2))
FROM raw_order_items
