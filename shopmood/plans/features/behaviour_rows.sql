-- Those rows, joined further with raw customers and payments.
-- uses: review_item_rows
SELECT *,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::BIGINT
        AS delay
FROM review_item_rows
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN order_payments USING (order_id)
