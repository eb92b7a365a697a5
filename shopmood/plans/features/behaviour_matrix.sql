-- Zero-filled behaviour with both labels.
-- uses: customer_activity, payment_method_counts, customer_delays, customer_labels
SELECT
    customer_id, total_orders, total_spent, total_freight, num_products, num_payment_types,
    coalesce(days_since_last_order, 0) AS days_since_last_order,
    coalesce(customer_lifetime, 0) AS customer_lifetime,
    coalesce(avg_days_between_orders, 0) AS avg_days_between_orders,
    coalesce(payment_count_bank_slip, 0) AS payment_count_bank_slip,
    coalesce(payment_count_credit_card, 0) AS payment_count_credit_card,
    coalesce(payment_count_debit_card, 0) AS payment_count_debit_card,
    coalesce(payment_count_voucher, 0) AS payment_count_voucher,
    coalesce(payment_count_wallet, 0) AS payment_count_wallet,
    coalesce(payment_count_other, 0) AS payment_count_other,
    avg_delivery_delay, late_delivery_count,
    coalesce(total_spent / nullif(num_products, 0), 0) AS avg_price_per_product,
    coalesce(total_freight / nullif(num_products, 0), 0) AS avg_freight_per_product,
    dissatisfied, churn_flag
FROM customer_activity
LEFT JOIN payment_method_counts USING (customer_id)
JOIN customer_delays USING (customer_id)
JOIN (SELECT customer_id, dissatisfied, churn_flag FROM customer_labels) USING (customer_id)
