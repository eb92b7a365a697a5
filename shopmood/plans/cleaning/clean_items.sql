-- The distinct rows of order_items, cleaned.
SELECT
    clean_text(order_id) AS order_id,
    coalesce(order_item_id, median(order_item_id) OVER ()) AS order_item_id,
    clean_text(product_id) AS product_id,
    clean_text(seller_id) AS seller_id,
    read_time(shipping_limit_date) AS shipping_limit_date,
    coalesce(price, median(price) OVER ()) AS price,
    coalesce(freight_value, median(freight_value) OVER ()) AS freight_value
FROM (
    SELECT DISTINCT * REPLACE (
        nan_to_null(price) AS price,
        nan_to_null(freight_value) AS freight_value
    )
    FROM order_items
)
