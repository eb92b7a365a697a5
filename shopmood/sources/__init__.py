"""Data I/O: table schemas, catalogs, CSV files, landing zone batches and shared storage."""
