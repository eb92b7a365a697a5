-- Customer features with each numeric gap filled by its column's median.
-- uses: customer_features
SELECT
    customer_id,
    cust_total_orders,
    coalesce(cust_total_spent, median(cust_total_spent) OVER ()) AS cust_total_spent,
    coalesce(cust_avg_price, median(cust_avg_price) OVER ()) AS cust_avg_price,
    coalesce(cust_price_std, median(cust_price_std) OVER ()) AS cust_price_std,
    coalesce(cust_price_max, median(cust_price_max) OVER ()) AS cust_price_max,
    coalesce(cust_price_min, median(cust_price_min) OVER ()) AS cust_price_min,
    coalesce(cust_avg_freight, median(cust_avg_freight) OVER ()) AS cust_avg_freight,
    cust_num_products,
    coalesce(cust_review_mean, median(cust_review_mean) OVER ()) AS cust_review_mean,
    coalesce(cust_review_std, median(cust_review_std) OVER ()) AS cust_review_std,
    coalesce(cust_review_min, median(cust_review_min) OVER ()) AS cust_review_min,
    coalesce(cust_review_max, median(cust_review_max) OVER ()) AS cust_review_max,
    coalesce(cust_review_median, median(cust_review_median) OVER ()) AS cust_review_median,
    coalesce(cust_review_skew, median(cust_review_skew) OVER ()) AS cust_review_skew,
    coalesce(cust_review_kurt, median(cust_review_kurt) OVER ()) AS cust_review_kurt,
    cust_num_bad_reviews,
    cust_num_good_reviews,
    review_count,
    coalesce(cust_avg_delivery, median(cust_avg_delivery) OVER ()) AS cust_avg_delivery,
    coalesce(cust_late_ratio, median(cust_late_ratio) OVER ()) AS cust_late_ratio,
    coalesce(cust_avg_delay, median(cust_avg_delay) OVER ()) AS cust_avg_delay,
    coalesce(cust_max_delay, median(cust_max_delay) OVER ()) AS cust_max_delay,
    coalesce(cust_min_delay, median(cust_min_delay) OVER ()) AS cust_min_delay,
    coalesce(cust_avg_month, median(cust_avg_month) OVER ()) AS cust_avg_month,
    coalesce(cust_avg_weekday, median(cust_avg_weekday) OVER ()) AS cust_avg_weekday,
    coalesce(cust_avg_hour, median(cust_avg_hour) OVER ()) AS cust_avg_hour,
    coalesce(cust_payment_total, median(cust_payment_total) OVER ()) AS cust_payment_total,
    coalesce(cust_payment_methods, median(cust_payment_methods) OVER ()) AS cust_payment_methods,
    coalesce(cust_installments_mean, median(cust_installments_mean) OVER ()) AS cust_installments_mean,
    coalesce(cust_installments_max, median(cust_installments_max) OVER ()) AS cust_installments_max,
    last_review_date,
    coalesce(ratio_good_bad_reviews, median(ratio_good_bad_reviews) OVER ()) AS ratio_good_bad_reviews,
    coalesce(avg_spent_per_order, median(avg_spent_per_order) OVER ()) AS avg_spent_per_order,
    coalesce(log_total_spent, median(log_total_spent) OVER ()) AS log_total_spent,
    coalesce(log_avg_price, median(log_avg_price) OVER ()) AS log_avg_price,
    coalesce(log_avg_delivery, median(log_avg_delivery) OVER ()) AS log_avg_delivery,
    coalesce(review_range, median(review_range) OVER ()) AS review_range,
    coalesce(review_ratio_extremes, median(review_ratio_extremes) OVER ()) AS review_ratio_extremes
FROM customer_features
