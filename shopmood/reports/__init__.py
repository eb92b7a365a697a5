"""Reports on satisfaction KPIs, exploratory analysis, data quality and job run health."""
