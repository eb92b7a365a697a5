-- The distinct rows of sellers, cleaned.
SELECT
    clean_text(seller_id) AS seller_id,
    clean_text(seller_zip_code_prefix) AS seller_zip_code_prefix,
    clean_text(seller_city) AS seller_city,
    clean_text(seller_state) AS seller_state
FROM (SELECT DISTINCT * FROM sellers)
