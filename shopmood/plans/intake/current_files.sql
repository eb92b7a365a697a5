-- Each file name's latest delivery.
SELECT * FROM landed_files
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, delivery_id DESC) = 1
