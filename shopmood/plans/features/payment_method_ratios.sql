-- Each method's share of a customer's payment rows.
-- uses: order_fact
SELECT customer_id, payment_type, count(payment_value) AS payment_rows,
    count(payment_value) / nullif(sum(count(payment_value)) OVER (PARTITION BY customer_id), 0) AS pay_ratio
FROM order_fact
WHERE payment_type IS NOT NULL
GROUP BY customer_id, payment_type
