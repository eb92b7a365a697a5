-- Review dates with a default for unreadable ones, and their calendar parts.
SELECT
    review_id, order_id, coalesce(created, TIMESTAMP '2018-07-15') AS review_date, created IS NULL AS was_repaired,
    strftime(review_date, '%Y-%m-%d') AS review_day, strftime(review_date, '%Y-%m') AS review_year_month,
    year(review_date)::INT AS review_year, month(review_date)::INT AS review_month,
    quarter(review_date)::INT AS review_quarter, if(review_month <= 6, 1, 2) AS review_semester
FROM (SELECT *, read_time(review_creation_date) AS created FROM order_reviews)
