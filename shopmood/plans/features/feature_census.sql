-- The columns, rows and null cells of each family of features.
-- uses: product_features, seller_features, payment_features, payment_method_ratios, customer_features
WITH product_cells AS (
    SELECT column_name, cell FROM (SELECT COLUMNS(* EXCLUDE (product_id))::VARCHAR FROM product_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), seller_cells AS (
    SELECT column_name, cell FROM (SELECT COLUMNS(* EXCLUDE (seller_id))::VARCHAR FROM seller_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), payment_cells AS (
    SELECT column_name, cell FROM (SELECT COLUMNS(* EXCLUDE (customer_id))::VARCHAR FROM payment_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pay_ratio_' || payment_type, pay_ratio::VARCHAR
    FROM (
        SELECT customer_id, unnest((SELECT list(DISTINCT payment_type) FROM payment_method_ratios)) AS payment_type
        FROM payment_features
    )
    LEFT JOIN payment_method_ratios USING (customer_id, payment_type)
), customer_cells AS (
    SELECT column_name, cell FROM (SELECT COLUMNS(* EXCLUDE (customer_id))::VARCHAR FROM customer_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), prefixes (family, pattern) AS (
    VALUES ('customer_totals', '^cust_total'), ('customer_reviews', '^cust_review'),
        ('customer_delivery', '^cust_(avg_delivery|late|avg_month)'),
        ('customer_payments', '^cust_(payment|installments)'), ('customer_logs', '^log_'),
        ('target', '^cust_review_mean')
)
SELECT family, count(DISTINCT column_name) AS feature_count, count(*) // feature_count AS entity_rows,
    count(*) - count(cell) AS null_cells
FROM (
    SELECT 'product' AS family, * FROM product_cells
    UNION ALL SELECT 'seller', * FROM seller_cells
    UNION ALL SELECT 'payment', * FROM payment_cells
    UNION ALL SELECT family, column_name, cell FROM customer_cells JOIN prefixes ON regexp_matches(column_name, pattern)
)
GROUP BY family
