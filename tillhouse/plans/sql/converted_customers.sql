SELECT trim(COLUMNS('_(id|prefix)$'), ' '),
       regexp_replace(trim(customer_city, ' '), '[[:space:]]+', ' ', 'g') AS customer_city,
       upper(trim(customer_state, ' ')) AS customer_state
FROM raw_customers
