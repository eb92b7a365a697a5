"""Jobs that backfill streaming tables from historical data."""
