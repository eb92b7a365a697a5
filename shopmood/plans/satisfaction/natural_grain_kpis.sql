-- The headline record when each order, item and review counts once.
-- uses: customer_totals_natural_grain
SELECT
    count(*) AS customers, avg(score) AS score_mean, stddev_samp(score) AS score_std,
    count(*) FILTER (score >= 4) / count(*) AS csat,
    100 * (csat - count(*) FILTER (score <= 2) / count(*)) AS nps,
    count(*) FILTER (score <= 2) / count(*) AS share_negative,
    count(*) FILTER (score > 2 AND score < 4) / count(*) AS share_neutral,
    csat AS share_positive,
    CASE WHEN min(score) < max(score) AND min(late_ratio) < max(late_ratio)
        THEN corr(score, late_ratio) END AS corr_late_ratio,
    CASE WHEN min(score) < max(score) AND min(price) < max(price)
        THEN corr(score, price) END AS corr_avg_price,
    CASE WHEN min(score) < max(score) AND min(order_count) < max(order_count)
        THEN corr(score, order_count) END AS corr_order_count
FROM (
    SELECT late_ratio, order_count,
        coalesce(review_mean, median(review_mean) OVER ()) AS score,
        coalesce(mean_price, median(mean_price) OVER ()) AS price
    FROM (SELECT *, total_spent / nullif(item_count, 0) AS mean_price FROM customer_totals_natural_grain)
)
