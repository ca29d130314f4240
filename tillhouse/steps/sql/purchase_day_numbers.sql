SELECT *, day(full_date)::INTEGER AS day_of_month, dayofweek(full_date)::INTEGER AS day_of_week,
       week(full_date)::INTEGER AS week_of_year, month(full_date)::INTEGER AS month_number,
       quarter(full_date)::INTEGER AS quarter_number, year(full_date)::INTEGER AS year_number
FROM purchase_days
