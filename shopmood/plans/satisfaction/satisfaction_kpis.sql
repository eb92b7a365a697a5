-- The headline record.
-- uses: build_master_table
SELECT
    count(*) AS customers, avg(score) AS score_mean, stddev_samp(score) AS score_std,
    count(*) FILTER (score >= 4) / count(*) AS csat,
    100 * (csat - count(*) FILTER (score <= 2) / count(*)) AS nps,
    count(*) FILTER (score <= 2) / count(*) AS share_negative,
    count(*) FILTER (score > 2 AND score < 4) / count(*) AS share_neutral,
    csat AS share_positive,
    CASE WHEN min(score) < max(score) AND min(cust_late_ratio) < max(cust_late_ratio)
        THEN corr(score, cust_late_ratio) END AS corr_late_ratio,
    CASE WHEN min(score) < max(score) AND min(cust_avg_price) < max(cust_avg_price)
        THEN corr(score, cust_avg_price) END AS corr_avg_price,
    CASE WHEN min(score) < max(score) AND min(cust_total_orders) < max(cust_total_orders)
        THEN corr(score, cust_total_orders) END AS corr_order_count
FROM (SELECT *, cust_review_mean AS score FROM build_master_table)
