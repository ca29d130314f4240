SELECT md5(review_id || '-' || order_id) AS order_review_fact_key, review_id, order_id,
       customer_key, order_status_key, purchase_date_key, delivered_customer_date_key,
       strftime(review_creation_date, '%Y%m%d')::INTEGER AS review_creation_date_key,
       strftime(review_answer_timestamp, '%Y%m%d')::INTEGER AS review_answer_date_key,
       review_score, concat(review_comment_title, review_comment_message) <> '' AS has_review_comment
FROM stg_order_reviews LEFT JOIN keyed_orders USING (order_id)
