-- The distinct rows of category_translation, cleaned.
SELECT
    clean_text(product_category_name) AS product_category_name,
    clean_text(product_category_name_english) AS product_category_name_english
FROM (SELECT DISTINCT * FROM category_translation)
