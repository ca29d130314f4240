SELECT max_installments, count(*) AS orders, sum(paid)::DECIMAL(22,2) AS total_paid, avg(paid) AS mean_paid
FROM paid_orders GROUP BY ALL
