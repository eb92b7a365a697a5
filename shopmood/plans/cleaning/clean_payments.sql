-- The distinct rows of order_payments, cleaned.
SELECT
    clean_text(order_id) AS order_id,
    coalesce(payment_sequential, median(payment_sequential) OVER ()) AS payment_sequential,
    clean_text(payment_type) AS payment_type,
    coalesce(payment_installments, median(payment_installments) OVER ()) AS payment_installments,
    coalesce(payment_value, median(payment_value) OVER ()) AS payment_value
FROM (
    SELECT DISTINCT * REPLACE (
        nan_to_null(payment_value) AS payment_value
    )
    FROM order_payments
)
