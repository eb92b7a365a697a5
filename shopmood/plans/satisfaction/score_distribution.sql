-- Customers per rounded score.
-- uses: build_master_table
SELECT score::INT AS score, count(customer_id) AS customers
FROM range(1, 6) AS levels (score) LEFT JOIN build_master_table ON round_even(cust_review_mean, 0) = score
GROUP BY score
