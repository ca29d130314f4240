SELECT DISTINCT change_id,
       trim(COLUMNS('^(order|customer)_id$'), ' '),
       lower(trim(order_status, ' ')) AS order_status,
       try_strptime(regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'),
           '^ *(?:0000.*|(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)) *$', 1), '%Y-%m-%d %H:%M:%S'),
       changed_at, ingestion_timestamp
FROM order_changes
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
