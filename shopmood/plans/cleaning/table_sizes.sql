-- The rows of each source table before and after dropping repeats.
-- uses: clean_orders, clean_items, clean_reviews, clean_payments, clean_products, clean_sellers, clean_customers
-- uses: clean_geolocation, clean_translations
SELECT * FROM (VALUES
    ('shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM clean_orders)),
    ('order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM clean_items)),
    ('order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM clean_reviews)),
    ('order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM clean_payments)),
    ('products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products)),
    ('sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM clean_sellers)),
    ('shop_customers', (SELECT count(*) FROM shop_customers), (SELECT count(*) FROM clean_customers)),
    ('geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM clean_geolocation)),
    ('category_translation', (SELECT count(*) FROM category_translation), (SELECT count(*) FROM clean_translations))
) AS sizes (table_name, rows_in, rows_out)
