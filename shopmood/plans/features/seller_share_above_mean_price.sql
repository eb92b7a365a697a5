-- The share of each seller's units priced above that seller's mean.
WITH sold AS (
    SELECT strip(seller_id) AS seller_id, nan_to_null(price) AS price
    FROM order_items WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS units, avg(price) AS mean_price, count(*) FILTER (price - mean > 1e-7) AS units_above,
    units_above / units AS share_above
FROM (SELECT *, avg(price) OVER (PARTITION BY seller_id) AS mean FROM sold)
GROUP BY seller_id
