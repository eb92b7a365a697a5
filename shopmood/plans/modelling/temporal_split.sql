-- Train, test and future customers by their last review.
-- uses: build_master_table
SELECT customer_id, coalesce(last_review_date, TIMESTAMP '2018-07-15') AS review_date,
    last_review_date IS NULL AS was_repaired,
    CASE WHEN review_date::DATE BETWEEN '2016-10-01' AND '2018-01-31' THEN 'train'
        WHEN review_date::DATE BETWEEN '2018-02-01' AND '2018-06-30' THEN 'test'
        WHEN review_date::DATE BETWEEN '2018-07-01' AND '2018-08-31' THEN 'future' END AS split,
    cust_review_mean AS score
FROM build_master_table
WHERE split IS NOT NULL
