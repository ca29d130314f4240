SELECT unnest(if(view_name = 'stg_orders', [view_name, 'int_orders_enriched'], [view_name])) AS view_name,
       * EXCLUDE (view_name)
FROM (
    SELECT view_name, declared.column_name, position, count(model) AS row_count, count(value) AS filled_count
    FROM staging_columns AS declared
    LEFT JOIN staging_cells AS cell ON cell.model = view_name AND cell.column_name = declared.column_name
    GROUP BY ALL
)
