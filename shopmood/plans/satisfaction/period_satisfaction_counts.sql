-- All and satisfied customers per period of their last review.
-- uses: build_master_table
SELECT period_kind, period_start, count(*) AS customers, count(*) FILTER (cust_review_mean >= 4) AS satisfied
FROM (
    SELECT cust_review_mean, unnest(['month', 'quarter', 'semester']) AS period_kind,
        unnest([
            date_trunc('month', last_review_date)::DATE,
            date_trunc('quarter', last_review_date)::DATE,
            make_date(year(last_review_date), if(month(last_review_date) <= 6, 1, 7), 1)
        ]) AS period_start
    FROM build_master_table
    WHERE last_review_date IS NOT NULL AND cust_review_mean IS NOT NULL
)
GROUP BY ALL
