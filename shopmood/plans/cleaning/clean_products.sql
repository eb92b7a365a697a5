-- The distinct rows of products, cleaned.
SELECT
    clean_text(product_id) AS product_id,
    clean_text(product_category_name) AS product_category_name,
    coalesce(product_photos_qty, median(product_photos_qty) OVER ()) AS product_photos_qty,
    coalesce(product_weight_g, median(product_weight_g) OVER ()) AS product_weight_g,
    coalesce(product_length_cm, median(product_length_cm) OVER ()) AS product_length_cm,
    coalesce(product_height_cm, median(product_height_cm) OVER ()) AS product_height_cm,
    coalesce(product_width_cm, median(product_width_cm) OVER ()) AS product_width_cm
FROM (
    SELECT DISTINCT * REPLACE (
        nan_to_null(product_weight_g) AS product_weight_g,
        nan_to_null(product_length_cm) AS product_length_cm,
        nan_to_null(product_height_cm) AS product_height_cm,
        nan_to_null(product_width_cm) AS product_width_cm
    )
    FROM products
)
