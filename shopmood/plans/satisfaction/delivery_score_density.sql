-- Customers per whole day of delivery time and rounded score.
-- uses: build_master_table
SELECT *, customers / sum(customers) OVER (PARTITION BY delivery_days) AS share_of_day
FROM (
    SELECT floor(cust_avg_delivery)::BIGINT AS delivery_days, round_even(cust_review_mean, 0)::BIGINT AS score,
        count(*) AS customers
    FROM build_master_table
    WHERE cust_avg_delivery IS NOT NULL AND cust_review_mean IS NOT NULL
    GROUP BY ALL
)
