-- Each delivery against the previous one of its name.
SELECT delivery_id, file_name, delivery_no, change,
    count(*) FILTER (change <> 'unchanged') OVER (PARTITION BY file_name ORDER BY delivery_no) AS content_version,
    size_change
FROM (
    SELECT delivery_id, file_name, row_number() OVER history AS delivery_no,
        CASE WHEN row_number() OVER history = 1 THEN 'new'
            WHEN content IS NOT DISTINCT FROM lag(content) OVER history THEN 'unchanged' ELSE 'changed' END AS change,
        strlen(content) - strlen(lag(content) OVER history) AS size_change
    FROM landed_files
    WINDOW history AS (PARTITION BY file_name ORDER BY modified_at, delivery_id)
)
