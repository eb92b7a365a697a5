-- The first 20 master rows in key order.
-- uses: build_master_table
SELECT row_number() OVER (ORDER BY customer_id)::INT AS position, * FROM build_master_table QUALIFY position <= 20
