-- Thirty equal bins per numeric master column.
-- uses: master_values
WITH spans AS (
    SELECT column_name, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        if(min(value) = max(value), 1, max(value) - min(value)) / 30 AS width
    FROM master_values WHERE value IS NOT NULL GROUP BY column_name
), binned AS (
    SELECT column_name, least(floor((value - low) / width + 1e-9) + 1, 30)::INT AS bin, value
    FROM master_values JOIN spans USING (column_name) WHERE value IS NOT NULL
)
SELECT column_name, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, count(value) AS customers
FROM (SELECT *, unnest(range(1, 31))::INT AS bin FROM spans) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
