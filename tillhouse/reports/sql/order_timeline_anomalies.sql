WITH steps AS (
    SELECT order_id, order_status, order_status IN ('shipped', 'delivered') AS has_left,
           order_purchase_timestamp AS purchase, order_approved_at AS approved,
           order_delivered_carrier_date AS carrier, order_delivered_customer_date AS delivered
    FROM silver_orders
)
SELECT order_id, rule, order_status, gap_seconds
FROM steps, LATERAL (VALUES
    ('approved_before_purchase', approved < purchase, date_diff('second', approved, purchase)),
    ('carrier_before_approved', carrier < approved, date_diff('second', carrier, approved)),
    ('delivered_before_carrier', delivered < carrier, date_diff('second', delivered, carrier)),
    ('missing_purchase', purchase IS NULL, NULL),
    ('missing_approved', approved IS NULL AND has_left, NULL),
    ('missing_carrier', carrier IS NULL AND has_left, NULL),
    ('missing_delivered', delivered IS NULL AND order_status = 'delivered', NULL)
) AS rules(rule, broken, gap_seconds)
WHERE broken
