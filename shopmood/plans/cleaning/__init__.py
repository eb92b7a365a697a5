"""Jobs that load, validate, profile and clean the source tables."""
