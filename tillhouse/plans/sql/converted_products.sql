SELECT trim(product_id, ' ') AS product_id,
       regexp_replace(trim(product_category_name, ' '), '[[:space:]]+', ' ', 'g') AS product_category_name,
       TRY_CAST(trunc(TRY_CAST(regexp_extract(COLUMNS('_(lenght|qty|g|cm)$'),
           '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+))[[:space:]]*$', 1) AS DECIMAL(38,28))) AS INTEGER)
FROM raw_products
