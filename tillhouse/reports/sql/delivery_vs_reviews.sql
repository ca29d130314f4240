SELECT delivery_outcome, count(*) AS reviews, avg(review_score) AS mean_score,
       count(*) FILTER (review_score IN (1, 2)) / count(*) AS low_share
FROM delivery_outcomes GROUP BY ALL
