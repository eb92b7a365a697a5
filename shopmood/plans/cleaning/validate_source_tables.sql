-- The checks on raw tables. The statement only runs if all required columns are there.
-- uses: table_sizes
SELECT *, violations = 0 AS passed
FROM (
    SELECT table_name, 'not_empty' AS check_name, (rows_in = 0)::BIGINT AS violations FROM table_sizes
    UNION ALL SELECT table_name, 'required_columns', 0 FROM table_sizes
    UNION ALL SELECT table_name, 'no_repeated_rows', rows_in - rows_out FROM table_sizes
    UNION ALL SELECT 'order_items', 'order_exists', count(*) FROM order_items
        WHERE strip(order_id) NOT IN (SELECT strip(order_id) FROM shop_orders)
    UNION ALL SELECT 'order_reviews', 'order_exists', count(*) FROM order_reviews
        WHERE strip(order_id) NOT IN (SELECT strip(order_id) FROM shop_orders)
    UNION ALL SELECT 'order_payments', 'order_exists', count(*) FROM order_payments
        WHERE strip(order_id) NOT IN (SELECT strip(order_id) FROM shop_orders)
)
