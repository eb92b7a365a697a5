-- Box-plot statistics of every numeric master column.
-- uses: master_values
SELECT column_name, count(value) AS value_count, q1, median, q3,
    least(min(value) FILTER (inside), q1) AS whisker_low, greatest(max(value) FILTER (inside), q3) AS whisker_high,
    count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM master_values
    JOIN (
        SELECT column_name,
            quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
        FROM master_values GROUP BY ALL
    ) USING (column_name)
)
GROUP BY column_name, q1, median, q3
