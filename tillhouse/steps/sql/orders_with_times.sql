SELECT trim(COLUMNS('_(id|status)$'), ' '),
       try_strptime(regexp_extract(COLUMNS('^order_.*_(timestamp|at|date)$'),
           '^ *(?:0000.*|(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)) *$', 1), '%Y-%m-%d %H:%M:%S')
FROM raw_orders
