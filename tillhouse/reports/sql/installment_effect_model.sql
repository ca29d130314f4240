SELECT customer_state, orders, CASE WHEN varies THEN COLUMNS(['slope', 'intercept', 'r_squared']) END
FROM (
    SELECT customer_state, count(*) AS orders, least(count(DISTINCT x), count(DISTINCT y)) > 1 AS varies,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, corr(y, x) ** 2 AS r_squared
    FROM (SELECT order_id, max_installments AS x, ln(paid) AS y FROM paid_orders WHERE paid > 0 AND x IS NOT NULL)
    LEFT JOIN silver_orders USING (order_id) LEFT JOIN silver_customers USING (customer_id)
    GROUP BY customer_state
)
