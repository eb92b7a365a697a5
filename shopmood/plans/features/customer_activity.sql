-- Spend, variety, recency and lifetime per customer.
-- uses: behaviour_rows
SELECT customer_id, count(*) AS total_orders,
    coalesce(sum(price), 0) AS total_spent, coalesce(sum(freight_value), 0) AS total_freight,
    count(DISTINCT product_id) AS num_products, count(DISTINCT payment_type) AS num_payment_types,
    min(order_purchase_timestamp) AS first_order_date, max(order_delivered_customer_date) AS last_order_date,
    floor(date_diff('microsecond', last_order_date, TIMESTAMP '2025-11-17') / 86400e6)::BIGINT AS days_since_last_order,
    floor(date_diff('microsecond', first_order_date, last_order_date) / 86400e6)::BIGINT AS customer_lifetime,
    customer_lifetime / total_orders AS avg_days_between_orders
FROM behaviour_rows
GROUP BY customer_id
