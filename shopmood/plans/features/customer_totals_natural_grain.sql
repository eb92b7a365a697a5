-- Totals per customer in which each item, review and payment counts once.
-- uses: clean_orders, clean_items, clean_reviews, clean_payments
SELECT
    customer_id, order_count,
    coalesce(item_count, 0) AS item_count, coalesce(review_count, 0) AS review_count,
    coalesce(payment_count, 0) AS payment_count, coalesce(total_spent, 0) AS total_spent,
    coalesce(total_freight, 0) AS total_freight, coalesce(total_paid, 0) AS total_paid,
    review_mean, late_ratio, coalesce(multiplied_spent, 0) AS multiplied_spent
FROM (
    SELECT customer_id, count(*) AS order_count,
        count(*) FILTER (order_delivered_customer_date >= order_estimated_delivery_date + INTERVAL 24 HOUR) / count(*)
            AS late_ratio
    FROM clean_orders GROUP BY customer_id
)
LEFT JOIN (
    SELECT customer_id, count(*) AS item_count, sum(price) AS total_spent, sum(freight_value) AS total_freight
    FROM clean_orders JOIN clean_items USING (order_id) GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS review_count, avg(review_score) AS review_mean
    FROM clean_orders JOIN clean_reviews USING (order_id) GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS payment_count, sum(payment_value) AS total_paid
    FROM clean_orders JOIN clean_payments USING (order_id) GROUP BY customer_id
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(price) AS multiplied_spent
    FROM clean_orders JOIN clean_items USING (order_id)
    LEFT JOIN clean_reviews USING (order_id) LEFT JOIN clean_payments USING (order_id)
    GROUP BY customer_id
) USING (customer_id)
