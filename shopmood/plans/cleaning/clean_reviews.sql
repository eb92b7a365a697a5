-- The distinct rows of order_reviews, cleaned.
SELECT
    clean_text(review_id) AS review_id,
    clean_text(order_id) AS order_id,
    coalesce(review_score, median(review_score) OVER ()) AS review_score,
    clean_text(review_comment_title) AS review_comment_title,
    clean_text(review_comment_message) AS review_comment_message,
    read_time(review_creation_date) AS review_creation_date,
    read_time(review_answer_timestamp) AS review_answer_timestamp
FROM (SELECT DISTINCT * FROM order_reviews)
