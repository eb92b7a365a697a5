-- Every cell of the source tables, as text.
SELECT 'shop_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_items' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_reviews' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'order_payments' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'products' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'sellers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM sellers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'shop_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM shop_customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'geolocation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM geolocation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'category_translation' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM category_translation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
