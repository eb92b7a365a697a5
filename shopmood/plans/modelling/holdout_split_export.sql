-- Train, test and holdout customers by their last review.
-- uses: build_master_table
SELECT customer_id,
    CASE WHEN last_review_date::DATE BETWEEN '2016-10-01' AND '2018-03-31' THEN 'train'
        WHEN last_review_date::DATE BETWEEN '2018-04-01' AND '2018-09-30' THEN 'test'
        WHEN last_review_date::DATE BETWEEN '2018-10-01' AND '2018-12-31' THEN 'holdout' END AS split,
    last_review_date, cust_review_mean
FROM build_master_table
WHERE split IS NOT NULL
