SELECT trim(order_id, ' ') AS order_id,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('^payment_sequential$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER),
       lower(trim(payment_type, ' ')) AS payment_type,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('^payment_installments$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER),
       TRY_CAST(regexp_extract(COLUMNS('^payment_value$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DECIMAL(12,2))
FROM raw_order_payments
