-- The size, time and digest of each file.
-- uses: current_files
SELECT file_name, delivery_id, modified_at, strlen(content) AS size_bytes, md5(content) AS md5 FROM current_files
