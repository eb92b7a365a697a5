-- Every numeric cell of the master table.
-- uses: build_master_table
SELECT * FROM (SELECT customer_id, COLUMNS(* EXCLUDE (customer_id, last_review_date))::DOUBLE FROM build_master_table)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (customer_id))))
