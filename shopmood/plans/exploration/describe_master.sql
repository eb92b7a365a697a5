-- A summary of every numeric master column.
-- uses: master_values
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM master_values
GROUP BY column_name
