-- The indicators per product category.
-- uses: order_fact, clean_translations
WITH reviewed AS (
    SELECT *, coalesce(english, product_category_name, 'unknown') AS category
    FROM order_fact
    LEFT JOIN (
        SELECT product_category_name, min(product_category_name_english) AS english FROM clean_translations GROUP BY ALL
    ) USING (product_category_name)
    WHERE order_item_id IS NOT NULL AND review_score IS NOT NULL
)
SELECT * FROM (
    SELECT category, count(*) AS customers, avg(score) AS score_mean, count(*) FILTER (score >= 4) / count(*) AS csat,
        100 * (csat - count(*) FILTER (score <= 2) / count(*)) AS nps
    FROM (SELECT category, avg(review_score) AS score FROM reviewed GROUP BY category, customer_id)
    GROUP BY category
)
JOIN (
    SELECT category, count(DISTINCT product_id) AS product_count, avg(was_late) AS late_ratio FROM reviewed GROUP BY ALL
) USING (category)
