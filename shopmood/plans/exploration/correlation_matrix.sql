-- The correlation of every pair of numeric master columns, which are either full or empty.
-- uses: master_values
SELECT a.column_name AS column_a, b.column_name AS column_b,
    CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
        THEN corr(a.value, b.value) END AS r
FROM master_values AS a JOIN master_values AS b USING (customer_id)
GROUP BY ALL
