-- Review results per purchase month and degree of lateness.
-- uses: clean_orders, clean_reviews
SELECT
    coalesce(strftime(order_purchase_timestamp, '%Y-%m'), 'unknown') AS purchase_month,
    CASE WHEN delay <= 0 THEN 'on_time' WHEN delay <= 3 THEN 'late' WHEN delay > 3 THEN 'very_late' ELSE 'unknown' END
        AS delay_band,
    count(DISTINCT order_row) AS order_count, count(review_score) AS review_count, avg(review_score) AS score_mean,
    avg((review_score >= 4)::INT) AS share_positive, avg((review_score <= 2)::INT) AS share_negative
FROM (
    SELECT *, row_number() OVER () AS order_row,
        floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::BIGINT
            AS delay
    FROM clean_orders
)
LEFT JOIN clean_reviews USING (order_id)
GROUP BY ALL
