-- Customers per month of last review and rounded score.
-- uses: build_master_table
SELECT
    date_trunc('month', last_review_date)::DATE AS review_month,
    count(*) FILTER (round_even(cust_review_mean, 0) = 1) AS score_1,
    count(*) FILTER (round_even(cust_review_mean, 0) = 2) AS score_2,
    count(*) FILTER (round_even(cust_review_mean, 0) = 3) AS score_3,
    count(*) FILTER (round_even(cust_review_mean, 0) = 4) AS score_4,
    count(*) FILTER (round_even(cust_review_mean, 0) = 5) AS score_5
FROM build_master_table
WHERE last_review_date IS NOT NULL AND cust_review_mean IS NOT NULL
GROUP BY ALL
