WITH reached AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS step
    FROM (
        SELECT * FROM converted_changes WHERE order_status IS NOT NULL
        QUALIFY lag(order_status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id)
                IS DISTINCT FROM order_status
    )
)
SELECT a.order_status AS from_status, b.order_status AS to_status, count(*) AS transitions,
       avg(floor(epoch(b.changed_at - a.changed_at))) / 3600 AS mean_hours,
       max(floor(epoch(b.changed_at - a.changed_at))) / 3600 AS max_hours
FROM reached AS a JOIN reached AS b ON b.order_id = a.order_id AND b.step = a.step + 1
GROUP BY ALL
