-- Master columns by their missing values.
-- uses: customer_features, build_master_table
SELECT column_name,
    CASE column_name WHEN 'customer_id' THEN 'categorical' WHEN 'last_review_date' THEN 'temporal' ELSE 'numeric' END
        AS kind,
    nulls_before, nulls_after, nulls_before > 0 AS has_nulls,
    row_number() OVER (ORDER BY nulls_before DESC, column_name)::INT AS null_rank
FROM (
    SELECT column_name, count(*) - count(cell) AS nulls_before
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_features)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
JOIN (
    SELECT column_name, count(*) - count(cell) AS nulls_after
    FROM (SELECT COLUMNS(*)::VARCHAR FROM build_master_table)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
) USING (column_name)
