-- CSAT and NPS per review month.
SELECT coalesce(strftime(read_time(review_creation_date), '%Y-%m'), 'unknown') AS review_month,
    count(*) AS review_count, avg(review_score) AS score_mean, avg((review_score >= 4)::INT) AS csat,
    100 * (csat - avg((review_score <= 2)::INT)) AS nps
FROM (SELECT DISTINCT * FROM order_reviews)
WHERE review_score IS NOT NULL
GROUP BY review_month
