-- Each raw column's kind and missing values.
-- uses: source_columns, source_cells
SELECT table_name, column_name, kind, count(source_cells.column_name) AS row_count, column_count,
    count(source_cells.column_name) FILTER (cell IS NULL OR (kind = 'numeric' AND cell LIKE '%nan')) AS null_count
FROM source_columns LEFT JOIN source_cells USING (table_name, column_name)
GROUP BY ALL
