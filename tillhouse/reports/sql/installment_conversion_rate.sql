WITH visits AS (
    SELECT DISTINCT visit_id, nullif(trim(order_id, ' '), '') AS named,
           if(offered_installments IS NULL, NULL, greatest(list_max(offered_installments), 1)) AS longest_plan
    FROM checkout_visits
), plans AS (
    SELECT longest_plan, count(*) AS visits, count(o.order_id) AS converted,
           count(named) - count(o.order_id) AS unknown_orders, count(o.order_id) - count(p.order_id) AS no_payment,
           count(*) FILTER (max_installments > 1) AS paid_in_installments, converted / count(*) AS conversion_rate
    FROM visits
    LEFT JOIN silver_orders AS o ON o.order_id = named
    LEFT JOIN paid_orders AS p ON p.order_id = o.order_id
    GROUP BY longest_plan
)
SELECT a.*, a.conversion_rate - b.conversion_rate AS rate_difference,
       sqrt(a.conversion_rate * (1 - a.conversion_rate) / a.visits
            + b.conversion_rate * (1 - b.conversion_rate) / b.visits) AS standard_error
FROM plans AS a LEFT JOIN plans AS b ON b.longest_plan = 1 AND a.longest_plan > 1
