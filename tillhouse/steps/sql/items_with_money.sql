SELECT * EXCLUDE (price, freight_value),
       TRY_CAST(regexp_extract(COLUMNS('^(price|freight_value)$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(12,2))
FROM raw_order_items
