-- Each person's class over all their accounts.
-- uses: order_fact
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT order_id) AS order_count,
    avg(review_score) AS score_mean, avg(was_late) AS late_ratio,
    coalesce(score_mean >= 4, false)::INT AS satisfied,
    coalesce(score_mean > 2 AND score_mean < 4, false)::INT AS neutral,
    coalesce(score_mean <= 2, false)::INT AS detractor
FROM order_fact
WHERE customer_unique_id <> 'unknown'
GROUP BY customer_unique_id
