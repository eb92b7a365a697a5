-- Every column of the source tables with its kind.
SELECT table_name, column_name, count(*) OVER (PARTITION BY table_name)::INT AS column_count,
    CASE WHEN column_type = 'VARCHAR' THEN 'categorical' WHEN column_type LIKE 'TIMESTAMP%' THEN 'temporal'
        ELSE 'numeric' END AS kind
FROM (
    SELECT 'shop_orders' AS table_name, * FROM (DESCRIBE shop_orders)
    UNION ALL SELECT 'order_items' AS table_name, * FROM (DESCRIBE order_items)
    UNION ALL SELECT 'order_reviews' AS table_name, * FROM (DESCRIBE order_reviews)
    UNION ALL SELECT 'order_payments' AS table_name, * FROM (DESCRIBE order_payments)
    UNION ALL SELECT 'products' AS table_name, * FROM (DESCRIBE products)
    UNION ALL SELECT 'sellers' AS table_name, * FROM (DESCRIBE sellers)
    UNION ALL SELECT 'shop_customers' AS table_name, * FROM (DESCRIBE shop_customers)
    UNION ALL SELECT 'geolocation' AS table_name, * FROM (DESCRIBE geolocation)
    UNION ALL SELECT 'category_translation' AS table_name, * FROM (DESCRIBE category_translation)
)
