-- Each log's counts and latest error.
-- uses: log_lines
SELECT log_name, count(*) AS line_count,
    count(*) FILTER (severity = 'error') AS errors, count(*) FILTER (severity = 'warning') AS warnings,
    max(line_id) FILTER (severity = 'error') AS last_error_line_id,
    arg_max(line, line_id) FILTER (severity = 'error') AS last_error
FROM log_lines
GROUP BY log_name
