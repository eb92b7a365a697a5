-- Box-plot statistics of two delivery measures at each score.
-- uses: master_values
WITH measured AS (
    SELECT column_name AS measure, cust_review_mean AS score, value
    FROM master_values JOIN build_master_table USING (customer_id)
    WHERE column_name IN ('cust_avg_delivery', 'cust_late_ratio') AND value IS NOT NULL AND score IS NOT NULL
)
SELECT measure, score, count(value) AS value_count, q1, median, q3,
    least(min(value) FILTER (inside), q1) AS whisker_low, greatest(max(value) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measured
    JOIN (
        SELECT measure, score,
            quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
        FROM measured GROUP BY ALL
    ) USING (measure, score)
)
GROUP BY measure, score, q1, median, q3
