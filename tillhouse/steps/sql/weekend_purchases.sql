SELECT *, isodow(full_date) > 5 AS is_weekend FROM purchase_days
