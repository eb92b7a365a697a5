-- Both labels and four basic predictors per customer.
-- uses: review_item_rows
SELECT customer_id, max(coalesce(review_score < 4, true))::INT AS dissatisfied,
    max(coalesce(review_score <= 2, false))::INT AS churn_flag,
    count(*) AS total_orders, avg(price) AS avg_order_value, avg(freight_value) AS avg_freight,
    count(DISTINCT product_id) AS num_products
FROM review_item_rows
GROUP BY customer_id
