-- The score, and its predictors standardised on training customers.
-- uses: master_values, temporal_split
WITH cells AS (
    SELECT * FROM master_values JOIN temporal_split USING (customer_id)
), scaling AS (
    SELECT column_name, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells WHERE split = 'train' GROUP BY column_name
)
SELECT * FROM (
    SELECT customer_id, split, score AS label, column_name, (value - mean) / deviation AS scaled
    FROM cells LEFT JOIN scaling USING (column_name)
)
PIVOT (first(scaled) FOR column_name IN (
    'cust_total_orders', 'cust_total_spent', 'cust_avg_price', 'cust_price_std', 'cust_price_max', 'cust_price_min',
    'cust_avg_freight', 'cust_num_products', 'cust_review_min', 'cust_review_max', 'cust_review_median',
    'cust_review_skew', 'cust_review_kurt', 'review_count', 'cust_avg_delivery', 'cust_late_ratio',
    'cust_avg_delay', 'cust_max_delay', 'cust_min_delay', 'cust_avg_month', 'cust_avg_weekday', 'cust_avg_hour',
    'cust_payment_total', 'cust_payment_methods', 'cust_installments_mean', 'cust_installments_max',
    'ratio_good_bad_reviews', 'avg_spent_per_order', 'log_total_spent', 'log_avg_price', 'log_avg_delivery',
    'review_range', 'review_ratio_extremes'
))
