-- Price, size and review features per product.
-- uses: order_fact
SELECT
    product_id,
    avg(price) AS prod_price_mean, stddev_samp(price) AS prod_price_std,
    max(price) AS prod_price_max, min(price) AS prod_price_min,
    avg(product_weight_g) AS prod_weight_mean, stddev_samp(product_weight_g) AS prod_weight_std,
    max(product_weight_g) AS prod_weight_max, min(product_weight_g) AS prod_weight_min,
    avg(product_length_cm) AS prod_length_mean, avg(product_height_cm) AS prod_height_mean,
    avg(product_width_cm) AS prod_width_mean,
    avg(volume) AS prod_volume_mean, stddev_samp(volume) AS prod_volume_std,
    avg(coalesce(product_weight_g > mean_weight + 1e-7, false)::INT) AS prod_is_heavy,
    avg(review_score) AS prod_review_mean, stddev_samp(review_score) AS prod_review_std,
    min(review_score) AS prod_review_min, max(review_score) AS prod_review_max,
    count(review_score) AS prod_review_count,
    CASE WHEN count(review_score) >= 3 THEN if(min(review_score) = max(review_score), 0, skewness(review_score)) END
        AS prod_review_skew,
    CASE WHEN count(review_score) >= 4 THEN if(min(review_score) = max(review_score), 0, kurtosis(review_score)) END
        AS prod_review_kurt,
    prod_price_mean / (prod_weight_mean + 1e-6) AS prod_price_per_weight,
    prod_volume_mean / (prod_weight_mean + 1e-6) AS prod_volume_per_weight,
    CASE WHEN prod_price_mean > -1 THEN ln(1 + prod_price_mean) END AS log_prod_price,
    CASE WHEN prod_weight_mean > -1 THEN ln(1 + prod_weight_mean) END AS log_prod_weight,
    CASE WHEN prod_volume_mean > -1 THEN ln(1 + prod_volume_mean) END AS log_prod_volume
FROM (
    SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume,
        avg(product_weight_g) OVER (PARTITION BY product_id) AS mean_weight
    FROM order_fact
)
WHERE product_id IS NOT NULL
GROUP BY product_id
