-- Each log's lines per severity.
-- uses: log_lines
SELECT log_name, severity, count(*) AS line_count, min(line_id) AS first_line_id FROM log_lines GROUP BY ALL
