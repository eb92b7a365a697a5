-- The indicators per customer state.
-- uses: build_master_table, clean_customers
SELECT coalesce(state, 'unknown') AS customer_state,
    count(*) AS customers, avg(score) AS score_mean, count(*) FILTER (score >= 4) / count(*) AS csat,
    100 * (csat - count(*) FILTER (score <= 2) / count(*)) AS nps,
    avg(cust_avg_delivery) AS avg_delivery, avg(cust_late_ratio) AS late_ratio,
    CASE WHEN min(score) < max(score) AND min(cust_late_ratio) < max(cust_late_ratio)
        THEN corr(score, cust_late_ratio) END AS corr_late_ratio
FROM (SELECT *, cust_review_mean AS score FROM build_master_table)
LEFT JOIN (SELECT customer_id, min(customer_state) AS state FROM clean_customers GROUP BY ALL) USING (customer_id)
GROUP BY customer_state
