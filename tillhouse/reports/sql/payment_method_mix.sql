SELECT payment_type, count(*) AS payments, sum(payment_value)::DECIMAL(22,2) AS total_value,
       total_value::DOUBLE / nullif(sum(total_value) OVER (), 0)::DOUBLE AS value_share,
       avg(payment_installments) AS mean_installments
FROM silver_order_payments GROUP BY payment_type
