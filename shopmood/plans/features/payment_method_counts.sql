-- Each paying customer's rows per method.
-- uses: behaviour_rows
SELECT
    customer_id,
    count(*) FILTER (payment_type = 'bank_slip') AS payment_count_bank_slip,
    count(*) FILTER (payment_type = 'credit_card') AS payment_count_credit_card,
    count(*) FILTER (payment_type = 'debit_card') AS payment_count_debit_card,
    count(*) FILTER (payment_type = 'voucher') AS payment_count_voucher,
    count(*) FILTER (payment_type = 'wallet') AS payment_count_wallet,
    count(*) FILTER (payment_type NOT IN ('bank_slip', 'credit_card', 'debit_card', 'voucher', 'wallet'))
        AS payment_count_other
FROM behaviour_rows
WHERE payment_type IS NOT NULL
GROUP BY customer_id
