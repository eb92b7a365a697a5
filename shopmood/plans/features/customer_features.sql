-- Spend, review, delivery, timing and payment features per customer, before gaps are filled.
-- uses: order_fact
SELECT
    customer_id, count(*) AS cust_total_orders,
    coalesce(sum(price), 0) AS cust_total_spent, avg(price) AS cust_avg_price, stddev_samp(price) AS cust_price_std,
    max(price) AS cust_price_max, min(price) AS cust_price_min,
    avg(freight_value) AS cust_avg_freight, count(DISTINCT product_id) AS cust_num_products,
    avg(review_score) AS cust_review_mean, stddev_samp(review_score) AS cust_review_std,
    min(review_score) AS cust_review_min, max(review_score) AS cust_review_max,
    median(review_score) AS cust_review_median,
    CASE WHEN count(review_score) >= 3 THEN if(min(review_score) = max(review_score), 0, skewness(review_score)) END
        AS cust_review_skew,
    CASE WHEN count(review_score) >= 4 THEN if(min(review_score) = max(review_score), 0, kurtosis(review_score)) END
        AS cust_review_kurt,
    count(*) FILTER (review_score <= 2) AS cust_num_bad_reviews,
    count(*) FILTER (review_score >= 4) AS cust_num_good_reviews,
    count(review_score) AS review_count,
    avg(delivery_time_days) AS cust_avg_delivery, avg(was_late) AS cust_late_ratio,
    avg(delay_vs_estimated) AS cust_avg_delay,
    max(delay_vs_estimated)::DOUBLE AS cust_max_delay, min(delay_vs_estimated)::DOUBLE AS cust_min_delay,
    avg(purchase_month) AS cust_avg_month, avg(purchase_weekday) AS cust_avg_weekday,
    avg(purchase_hour) AS cust_avg_hour,
    coalesce(sum(payment_value), 0) AS cust_payment_total, count(DISTINCT payment_type)::DOUBLE AS cust_payment_methods,
    avg(payment_installments) AS cust_installments_mean, max(payment_installments) AS cust_installments_max,
    max(review_creation_date) AS last_review_date,
    cust_num_good_reviews / (cust_num_bad_reviews + 1) AS ratio_good_bad_reviews,
    cust_total_spent / (cust_total_orders + 1) AS avg_spent_per_order,
    CASE WHEN cust_total_spent > -1 THEN ln(1 + cust_total_spent) END AS log_total_spent,
    CASE WHEN cust_avg_price > -1 THEN ln(1 + cust_avg_price) END AS log_avg_price,
    CASE WHEN cust_avg_delivery > -1 THEN ln(1 + cust_avg_delivery) END AS log_avg_delivery,
    cust_review_max - cust_review_min AS review_range,
    (cust_num_bad_reviews + cust_num_good_reviews) / (review_count + 1) AS review_ratio_extremes
FROM order_fact
GROUP BY customer_id
