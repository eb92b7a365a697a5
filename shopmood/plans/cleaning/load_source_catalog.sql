-- What each column holds after a trip through CSV.
-- uses: source_columns, source_cells
WITH loaded AS (
    SELECT * REPLACE (CASE WHEN cell NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
        'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ) THEN cell END AS cell)
    FROM source_cells
)
SELECT table_name, column_name, count(loaded.column_name) AS row_count,
    count(loaded.column_name) - count(cell) AS null_count,
    CASE WHEN kind = 'categorical' THEN coalesce(sum(length(cell)), 0)::BIGINT END AS total_chars
FROM source_columns LEFT JOIN loaded USING (table_name, column_name)
GROUP BY table_name, column_name, kind
