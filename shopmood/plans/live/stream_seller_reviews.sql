-- The scores that each seller's items received.
SELECT strip(seller_id) AS seller_id, count(*) AS seller_review_count,
    avg(review_score) AS seller_review_mean, stddev_samp(review_score) AS seller_review_std,
    min(review_score) AS seller_review_min, max(review_score) AS seller_review_max
FROM (
    SELECT DISTINCT * REPLACE (
        nan_to_null(price) AS price,
        nan_to_null(freight_value) AS freight_value
    )
    FROM order_items
) AS items
JOIN (SELECT DISTINCT * FROM order_reviews) AS reviews ON strip(items.order_id) = strip(reviews.order_id)
WHERE seller_id IS NOT NULL AND review_score IS NOT NULL
GROUP BY 1
