SELECT trim(COLUMNS(*), ' ') FROM raw_customers
