-- The rows of each source table.
-- uses: table_sizes
SELECT table_name, rows_in AS row_count FROM table_sizes
