-- The distinct rows of shop_customers, cleaned.
SELECT
    clean_text(customer_id) AS customer_id,
    clean_text(customer_unique_id) AS customer_unique_id,
    clean_text(customer_zip_code_prefix) AS customer_zip_code_prefix,
    clean_text(customer_city) AS customer_city,
    clean_text(customer_state) AS customer_state
FROM (SELECT DISTINCT * FROM shop_customers)
