-- Payments, scaled and one-hot encoded as the training period dictates.
-- uses: clean_payments, clean_orders
WITH marked AS (
    SELECT *, order_id IN (
        SELECT order_id FROM clean_orders WHERE order_purchase_timestamp::DATE BETWEEN '2016-10-01' AND '2018-01-31'
    ) AS is_train
    FROM clean_payments
), train AS (
    SELECT payment_value AS v, payment_installments AS i, payment_type AS method FROM marked WHERE is_train
)
SELECT order_id, payment_sequential::BIGINT AS payment_sequential, payment_type, is_train,
    (payment_value - (SELECT avg(v) FROM train)) / (SELECT if(min(v) = max(v), 1, stddev_pop(v)) FROM train)
        AS scaled_value,
    (payment_installments - (SELECT avg(i) FROM train)) / (SELECT if(min(i) = max(i), 1, stddev_pop(i)) FROM train)
        AS scaled_installments,
    [(category = payment_type)::INT FOR category IN categories] AS one_hot
FROM (SELECT *, (SELECT coalesce(list(DISTINCT method ORDER BY method), []) FROM train) AS categories FROM marked)
