"""Ingestion of delivered CSV files: version tracking, validation and record parsing."""
