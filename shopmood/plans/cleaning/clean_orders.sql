-- The distinct rows of shop_orders, cleaned.
SELECT
    clean_text(order_id) AS order_id,
    clean_text(customer_id) AS customer_id,
    clean_text(order_status) AS order_status,
    order_purchase_timestamp,
    read_time(order_approved_at) AS order_approved_at,
    read_time(order_delivered_carrier_date) AS order_delivered_carrier_date,
    order_delivered_customer_date,
    order_estimated_delivery_date
FROM (SELECT DISTINCT * FROM shop_orders)
