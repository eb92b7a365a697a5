-- However the rows arrive, the refreshed table equals a fresh build.
-- uses: build_master_table
SELECT * FROM build_master_table
