SELECT * FROM silver_order_reviews
WHERE greatest(length(review_id) - 50, length(order_id) - 50, length(review_comment_title) - 255,
               length(review_comment_message) - 2000) <= 0
