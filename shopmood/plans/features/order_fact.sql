-- One row per combination of a cleaned order's items, reviews and payments.
-- uses: clean_orders, clean_items, clean_reviews, clean_payments, clean_products, clean_sellers, clean_customers
SELECT
    order_id, customer_id, order_item_id::BIGINT AS order_item_id, product_id, seller_id, price, freight_value,
    review_id, review_score, review_creation_date,
    payment_sequential::BIGINT AS payment_sequential, payment_type, payment_installments, payment_value,
    product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    seller_state, customer_unique_id, customer_state,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)::BIGINT
        AS delivery_time_days,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::BIGINT
        AS delay_vs_estimated,
    coalesce(delay_vs_estimated > 0, false)::INT AS was_late,
    month(order_purchase_timestamp)::INT AS purchase_month,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_weekday,
    hour(order_purchase_timestamp)::INT AS purchase_hour
FROM clean_orders
LEFT JOIN clean_items USING (order_id)
LEFT JOIN clean_reviews USING (order_id)
LEFT JOIN clean_payments USING (order_id)
LEFT JOIN clean_products USING (product_id)
LEFT JOIN clean_sellers USING (seller_id)
LEFT JOIN clean_customers USING (customer_id)
