-- The physical lines of each CSV file, less the header.
-- uses: current_files
SELECT file_name, len(regexp_extract_all(content, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+')) - 1 AS data_lines
FROM current_files
WHERE ends_with(file_name, '.csv')
