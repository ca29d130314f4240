SELECT strftime(midnight, '%Y%m%d')::INTEGER AS date_key, midnight::DATE AS full_date
FROM range(TIMESTAMP '2015-01-01', TIMESTAMP '2022-01-01', INTERVAL 1 DAY) AS days(midnight)
