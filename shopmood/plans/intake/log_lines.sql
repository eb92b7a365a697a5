-- Log lines with their severity.
SELECT *,
    CASE WHEN regexp_matches(line, 'ERROR|CRITICAL') THEN 'error' WHEN contains(line, 'WARNING') THEN 'warning'
        WHEN contains(line, 'INFO') THEN 'info' ELSE 'other' END AS severity
FROM run_log
