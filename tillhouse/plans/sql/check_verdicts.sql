WITH cells AS (
    SELECT * FROM staging_cells
    UNION ALL SELECT * FROM intermediate_cells
    UNION ALL SELECT * FROM dimension_cells
    UNION ALL SELECT * FROM fact_cells
), counted AS (
    SELECT model, column_name, value, count(*) AS n FROM cells GROUP BY ALL
)
SELECT suite, checks.model, checks.column_name, check_name,
       coalesce(CASE check_name
           WHEN 'not_null' THEN sum(own.n) FILTER (own.value IS NULL)
           WHEN 'unique' THEN count(own.value) FILTER (own.n > 1)
           WHEN 'relationships' THEN sum(own.n) FILTER (own.value IS NOT NULL AND held.value IS NULL)
       END, 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM declared_checks AS checks
LEFT JOIN counted AS own ON own.model = checks.model AND own.column_name = checks.column_name
LEFT JOIN counted AS held ON held.model = parent AND held.column_name = parent_column AND held.value = own.value
GROUP BY suite, checks.model, checks.column_name, check_name
