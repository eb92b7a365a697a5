-- Raw orders of known customers, joined with their reviews, items and products.
SELECT * REPLACE (
    nan_to_null(price) AS price, nan_to_null(freight_value) AS freight_value
)
FROM shop_orders
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN order_items USING (order_id)
LEFT JOIN products USING (product_id)
WHERE customer_id IS NOT NULL
