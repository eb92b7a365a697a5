-- Payment value, instalment and method features per customer.
-- uses: order_fact
SELECT
    customer_id,
    coalesce(sum(payment_value), 0) AS pay_total, avg(payment_value) AS pay_mean, stddev_samp(payment_value) AS pay_std,
    min(payment_value) AS pay_min, max(payment_value) AS pay_max, median(payment_value) AS pay_median,
    avg(payment_installments) AS pay_installments_mean, max(payment_installments) AS pay_installments_max,
    stddev_samp(payment_installments) AS pay_installments_std,
    count(DISTINCT payment_type) AS pay_num_methods, count(payment_value) AS pay_count
FROM order_fact
GROUP BY customer_id
