-- Range, price, review, size and delivery features per seller.
-- uses: order_fact
SELECT
    seller_id, count(DISTINCT product_id) AS seller_num_products, count(*) AS seller_total_orders,
    avg(price) AS seller_avg_price, stddev_samp(price) AS seller_price_std,
    max(price) AS seller_price_max, min(price) AS seller_price_min,
    avg(review_score) AS seller_review_mean, stddev_samp(review_score) AS seller_review_std,
    min(review_score) AS seller_review_min, max(review_score) AS seller_review_max,
    count(review_score) AS seller_review_count,
    CASE WHEN count(review_score) >= 3 THEN if(min(review_score) = max(review_score), 0, skewness(review_score)) END
        AS seller_review_skew,
    CASE WHEN count(review_score) >= 4 THEN if(min(review_score) = max(review_score), 0, kurtosis(review_score)) END
        AS seller_review_kurt,
    avg(product_weight_g) AS seller_weight_mean, stddev_samp(product_weight_g) AS seller_weight_std,
    max(product_weight_g) AS seller_weight_max, min(product_weight_g) AS seller_weight_min,
    avg(delivery_time_days) AS seller_avg_delivery, max(delivery_time_days)::DOUBLE AS seller_max_delivery,
    avg(was_late) AS seller_late_ratio,
    avg(volume) AS seller_volume_mean, stddev_samp(volume) AS seller_volume_std,
    seller_avg_price / (seller_num_products + 1e-6) AS seller_price_per_product,
    seller_volume_mean / (seller_weight_mean + 1e-6) AS seller_volume_per_weight,
    CASE WHEN seller_avg_price > -1 THEN ln(1 + seller_avg_price) END AS log_seller_avg_price,
    CASE WHEN seller_weight_mean > -1 THEN ln(1 + seller_weight_mean) END AS log_seller_weight_mean,
    CASE WHEN seller_volume_mean > -1 THEN ln(1 + seller_volume_mean) END AS log_seller_volume_mean
FROM (SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume FROM order_fact)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
