-- Delivery times, delays and the purchase calendar of every order.
SELECT
    order_id,
    floor(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400e6)::BIGINT
        AS delivery_time_days,
    floor(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400e6)::BIGINT
        AS delay_vs_estimated,
    coalesce(delay_vs_estimated > 0, false)::INT AS was_late,
    date_diff('microsecond', order_purchase_timestamp, read_time(order_approved_at)) / 3600e6 AS approval_delay,
    date_diff('microsecond', read_time(order_approved_at), read_time(order_delivered_carrier_date)) / 3600e6
        AS carrier_delay,
    month(order_purchase_timestamp)::INT AS purchase_month,
    day(order_purchase_timestamp)::INT AS purchase_day,
    (isodow(order_purchase_timestamp) - 1)::INT AS purchase_weekday,
    hour(order_purchase_timestamp)::INT AS purchase_hour
FROM (SELECT DISTINCT * FROM shop_orders)
