WITH days(full_date) AS (
    SELECT full_date FROM calendar_days
    UNION SELECT unnest([*COLUMNS('^order_.*_(timestamp|at|date)$')])::DATE FROM silver_orders
    UNION SELECT shipping_limit_date::DATE FROM silver_order_items
    UNION SELECT unnest([review_creation_date, review_answer_timestamp])::DATE FROM silver_order_reviews
)
SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date, day(full_date)::INTEGER AS day_of_month,
       dayofweek(full_date)::INTEGER AS day_of_week, dayname(full_date) AS day_name,
       week(full_date)::INTEGER AS week_of_year, month(full_date)::INTEGER AS month_number,
       monthname(full_date) AS month_name, quarter(full_date)::INTEGER AS quarter_number,
       year(full_date)::INTEGER AS year_number, isodow(full_date) > 5 AS is_weekend
FROM days WHERE full_date IS NOT NULL
