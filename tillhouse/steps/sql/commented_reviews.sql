SELECT review_id, review_comment_title, review_comment_message,
       coalesce(review_comment_title <> '' OR review_comment_message <> '', false) AS has_review_comment
FROM silver_order_reviews
